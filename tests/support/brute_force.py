"""Pure-Python, file-by-file reference implementation of the import, used to verify the Spark jobs."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date
from itertools import count, takewhile

import pyarrow.parquet as pq

LIST_FIELDS = ("passwords", "domain_names", "services", "usernames", "email_addresses")


def read_table(folder, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def read_files(folder):
    return {name: content for name, _, content in read_table(folder, "device_files")}


def _reject_json_constant(constant):
    raise ValueError(constant)


def json_object(content):
    """Parse ``content`` as a single strict JSON object, or return None if it is not one."""
    try:
        value = json.loads(content.decode(), parse_constant=_reject_json_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _to_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _parse_id(value):
    if isinstance(value, str) and re.fullmatch(" *[+-]?[0-9]+ *", value):
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _parse_date(value):
    if not isinstance(value, str) or not re.fullmatch(
        "[0-9]{4}(-[0-9]{1,2}){2}", value
    ):
        return None
    try:
        return date(*map(int, value.split("-")))
    except ValueError:
        return None


@dataclass
class ParseResult:
    reason: str | None
    record: tuple = ()
    lists: dict = field(default_factory=dict)

    @property
    def size(self):
        return sum(map(len, self.lists.values()))


def parse_file(content):
    if content.decode(errors="ignore").encode() != content:
        return ParseResult("encoding")
    document = json_object(content)
    if document is None:
        return ParseResult("json")
    values = defaultdict(lambda: None, document)
    if _parse_id(values["id"]) is None:
        return ParseResult("id")
    if not all(isinstance(values[key], list | None) for key in LIST_FIELDS):
        return ParseResult("list")
    parsers = {"id": _parse_id, "device_ip_addr": _to_text, "timestamp": _parse_date}
    parsers |= {"country": _to_text, "keyboard": _to_text}
    record = tuple(parse(values[key]) for key, parse in parsers.items())
    return ParseResult(
        None,
        record,
        {key: list(map(_to_text, values[key] or ())) for key in LIST_FIELDS},
    )


def parse_valid_files(files):
    results = {name: parse_file(content) for name, content in files.items()}
    return {name: result for name, result in results.items() if not result.reason}


def number_of(name):
    digits = re.match("[0-9]*", name).group()
    is_canonical = digits and name == f"{int(digits):07d}.json" and int(digits) < 2**63
    return int(digits) if is_canonical else None


def sort_by_file_number(files, start=0):
    names = [
        name
        for name in files
        if number_of(name) is not None and number_of(name) >= start
    ]
    return {name: files[name] for name in sorted(names, key=number_of)}


def get_scanned_files(files, start=414_700):
    names = takewhile(
        files.__contains__, (f"{number:07d}.json" for number in count(start))
    )
    return {name: files[name] for name in names}


def pending(folder):
    processed = {row[0] for row in read_table(folder, "processed_files")}
    return {
        name: data
        for name, data in get_scanned_files(read_files(folder)).items()
        if name not in processed
    }


def compute_streamed_outcomes(files):
    input_files = sort_by_file_number(files, start=414_700)
    valid_files = parse_valid_files(input_files)
    first_file_by_id = {}
    outcomes = [
        (name, False, None, False, 0) for name in input_files if name not in valid_files
    ]
    for name, result in valid_files.items():
        record_id = result.record[0]
        outcomes.append(
            (
                name,
                True,
                record_id,
                first_file_by_id.setdefault(record_id, name) == name,
                result.size,
            )
        )
    return outcomes


def watchlist_alerts(folder):
    watch_ids_by_email = defaultdict(list)
    for watch_id, kind, term in read_table(folder, "watchlist"):
        if kind == "email" and term and term.strip(" "):
            watch_ids_by_email[term.strip(" ").lower()].append(watch_id)
    return {
        (watch_id, result.record[0], address)
        for result in parse_valid_files(read_files(folder)).values()
        for address in {
            (email or "").strip(" ").lower() for email in result.lists[LIST_FIELDS[-1]]
        }
        for watch_id in watch_ids_by_email[address]
    }


def extract_service_domain(url):
    host = re.sub("^https?://", "", url or "").split("/")[0].lower()
    host = re.sub(r"^(www|m|login|accounts)\.", "", host)
    domain_labels = host.split(".")[-2:]
    return ".".join(domain_labels) if all(domain_labels) else host


@dataclass
class ReferenceModel:
    """In-memory tables: ``records`` keyed by id, and each child table as (record id, value) pairs."""

    records: dict = field(default_factory=dict)
    children: dict = field(default_factory=lambda: {name: [] for name in LIST_FIELDS})

    @classmethod
    def of_folder(cls, folder):
        records = {row[0]: row for row in read_table(folder, "records")}
        return cls(
            records,
            {
                name: [row[1:] for row in read_table(folder, name)]
                for name in LIST_FIELDS
            },
        )

    def add(self, files):
        for result in parse_valid_files(files).values():
            self.records.setdefault(result.record[0], result.record)
            for name, values in result.lists.items():
                self.children[name] += [(result.record[0], value) for value in values]
        return self

    def sizes(self):
        counters = [
            Counter(record_id for record_id, _ in self.children[name])
            for name in LIST_FIELDS
        ]
        return {
            record_id: tuple(counter[record_id] for counter in counters)
            for record_id in self.records
        }

    def measures(self, threshold=500):
        token_counts = Counter(
            token for _, token in self.children["passwords"] if token
        )
        weak_record_ids = {
            record_id
            for record_id, token in self.children["passwords"]
            if token_counts[token] > threshold
        }
        return {
            record_id: (*sizes, record_id in weak_record_ids)
            for record_id, sizes in self.sizes().items()
        }

    def service_usage(self):
        ids_by_service = defaultdict(list)
        for record_id, url in self.children["services"]:
            ids_by_service[extract_service_domain(url)].append(record_id)
        return {
            name: (len(ids), len(set(ids) - {None}))
            for name, ids in ids_by_service.items()
            if name
        }

    def baskets(self):
        services_by_record = defaultdict(set)
        for record_id, url in self.children["services"]:
            if record_id is not None and extract_service_domain(url):
                services_by_record[record_id].add(extract_service_domain(url))
        return services_by_record
