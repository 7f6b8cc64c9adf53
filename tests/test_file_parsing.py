"""Test device file validation and parsing against Python's strict JSON parser."""

import json
import random
from collections import Counter, defaultdict

import pytest

from credlens.functions import exact_json
from credlens.operators import delivery_audit, file_parsing
from credlens.queries import deliveries
from credlens.schemas import RECORD_COLUMNS
from tests.support import brute_force, samples
from tests.support.comparison import assert_same_rows

DATASETS = ["realistic", "awkward", "empty"]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_contents(spark, contents):
    files_df = samples.make_device_files_df(
        spark, {str(index): data for index, data in enumerate(contents)}
    )
    return sorted(
        file_parsing.parse_files(files_df).collect(), key=lambda row: int(row.filename)
    )


def compute_key_profile(files):
    documents = filter(None, map(brute_force.json_object, files.values()))
    counts = Counter(
        (key, JSON_TYPES.get(type(value), "number"))
        for members in documents
        for key, value in members.items()
    )
    imported_keys = {*RECORD_COLUMNS, *brute_force.LIST_FIELDS}
    return [
        (key, json_type, count, key in imported_keys)
        for (key, json_type), count in counts.items()
    ]


def generate_corrupted_documents(count):
    # Apply random mutations to synthetic documents.
    rng = random.Random(11)
    seed_documents = [
        data for data, reason in samples.FILE_PARSE_CASES if reason in (None, "list")
    ]
    fragments = [bytes([byte]) for byte in b'{}[]",:\\ 0-.nt\n'] + [
        b"",
        b"null",
        b'"passwords":',
    ]
    for _ in range(count):
        data = rng.choice(seed_documents)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(data) + 1)
            data = (
                data[:offset]
                + rng.choice(fragments)
                + data[offset + rng.choice([0, 0, 1, 3]) :]
            )
        yield data


def test_parse_files_reports_expected_failure_reasons(spark):
    contents, reasons = zip(*samples.FILE_PARSE_CASES, strict=True)
    assert [brute_force.parse_file(data).reason for data in contents] == list(reasons)
    for data, reason, row in zip(
        contents, reasons, parse_contents(spark, contents), strict=True
    ):
        assert row.reason == reason, data
        assert (
            (row.error_msg is None)
            if reason is None
            else (0 < len(row.error_msg) <= 1000)
        )


def test_validation_matches_strict_parser_on_corrupted_documents(spark):
    contents = list(generate_corrupted_documents(20_000))
    for data, row in zip(contents, parse_contents(spark, contents), strict=True):
        assert row.reason == brute_force.parse_file(data).reason, data


def test_key_profile_matches_strict_parser_on_corrupted_documents(spark):
    files = {
        str(index): data
        for index, data in enumerate(generate_corrupted_documents(5000))
    }
    profile_df = delivery_audit.file_key_profile(
        samples.make_device_files_df(spark, files)
    )
    assert_same_rows(profile_df, compute_key_profile(files))


def test_key_profile_uses_last_value_of_duplicate_key_in_wide_document(spark):
    document = samples.document(**{f"key{index}": index for index in range(50_000)})
    files_df = samples.make_device_files_df(
        spark, {"wide": document[:-1] + b', "key7": null}'}
    )
    type_counts_df = (
        delivery_audit.file_key_profile(files_df).groupBy("json_type").count()
    )
    assert_same_rows(type_counts_df, [("number", 49_999), ("null", 1)])


def test_long_values_are_not_truncated(spark):
    value = 'x"\\' * 2_000_000
    valid_row, invalid_row = parse_contents(
        spark,
        [
            samples.document(id=1, usernames=[value]),
            samples.document(id=1, usernames=value),
        ],
    )
    assert valid_row.usernames == [value]
    assert invalid_row.reason == "list"


def test_long_keys_long_numbers_and_deep_nesting_parse_without_data_loss(spark):
    nested_arrays = "[" * 1001 + "]" * 1001
    nested_objects = '{"a":' * 1001 + "1" + "}" * 1001
    members = [
        f'"{"k" * 50_001}": 1',
        f'"other": {"9" * 100_001}',
        f'"other": {"[" * 100_001 + "]" * 100_001}',
        f'"other": {nested_objects}',
        f'"keyboard": {nested_arrays}',
        f'"keyboard": {nested_objects}',
        f'"usernames": ["a", {nested_arrays}, {"9" * 1001}]',
    ]
    contents = [f'{{{member}, "id": 3}}'.encode() for member in members]
    rows = parse_contents(spark, contents)
    assert [(row.reason, row.id) for row in rows] == [(None, 3)] * 7
    assert [row.keyboard for row in rows] == [None] * 4 + [
        nested_arrays,
        nested_objects,
        None,
    ]
    assert rows[-1].usernames == ["a", nested_arrays, "9" * 1001]

    files_df = samples.make_device_files_df(
        spark, {str(n): data for n, data in enumerate(contents)}
    )
    key_types = [("k" * 50_001, "number"), ("other", "number"), ("usernames", "array")]
    key_types += [
        (key, json_type)
        for key in ("other", "keyboard")
        for json_type in ("array", "object")
    ]
    expected = [("id", "number", 7), *((*key_type, 1) for key_type in key_types)]
    assert_same_rows(
        delivery_audit.file_key_profile(files_df).drop("is_imported"), expected
    )


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["1e400", "2e400", "1e-400", "1.50", "-0", "1E+2"]
    numbers += ["12345678901234567890.5", "12345678901234567891.5"]
    contents = [
        f'{{"id": 1, "country":\n{n}, "passwords": [{n}, {{"a": [ {n} ]}}]}}'
        for n in numbers
    ]
    rows = parse_contents(spark, [text.encode() for text in contents])
    assert [row.country for row in rows] == numbers
    assert [row.passwords for row in rows] == [[n, f'{{"a":[{n}]}}'] for n in numbers]


def test_typical_files_skip_python_fallback_parser(spark, monkeypatch):
    monkeypatch.setattr(file_parsing, "_read_exactly", lambda text: 1 / 0)
    document = samples.document(
        id=1, device_ip_addr="192.0.2.7", passwords=["1e5f", 12], other={}
    )
    assert parse_contents(spark, [document])[0].passwords == ["1e5f", "12"]


def test_parse_object_members_matches_strict_parser():
    for data in generate_corrupted_documents(20_000):
        text = data.decode(errors="ignore")
        expected, members = brute_force.json_object(
            text.encode()
        ), exact_json.parse_object_members(text)
        assert (members is None) == (expected is None), text
        values = [json.loads("".join(tokens)) for tokens in (members or {}).values()]
        assert values == list((expected or {}).values())


@pytest.mark.parametrize("tables", DATASETS)
def test_validate_files(spark, folders, tables):
    files = brute_force.read_files(folders[tables])
    reasons = {
        name: brute_force.parse_file(data).reason for name, data in files.items()
    }
    expected = [(name, reason is None, reason) for name, reason in reasons.items()]
    assert_same_rows(deliveries.validate_files(spark, folders[tables]), expected)


@pytest.mark.parametrize("tables", DATASETS)
def test_parse_file_records(spark, folders, tables):
    valid_files = brute_force.parse_valid_files(brute_force.read_files(folders[tables]))
    expected = [(name, *parsed.record) for name, parsed in valid_files.items()]
    assert_same_rows(deliveries.parse_file_records(spark, folders[tables]), expected)


@pytest.mark.parametrize("tables", DATASETS)
def test_explode_file_lists(spark, folders, tables):
    valid_files = brute_force.parse_valid_files(brute_force.read_files(folders[tables]))
    expected = [
        (name, key, position, parsed.record[0], value)
        for name, parsed in valid_files.items()
        for key, values in parsed.lists.items()
        for position, value in enumerate(values)
    ]
    rows = deliveries.explode_file_lists(spark, folders[tables]).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert len({row.child_id for row in rows} - {None}) == len(rows)


@pytest.mark.parametrize("tables", DATASETS)
def test_repeated_id_conflicts(spark, folders, tables):
    files = brute_force.read_files(folders[tables])
    valid_files = brute_force.parse_valid_files(files)
    names_by_id = defaultdict(list)
    for name in sorted(valid_files):
        names_by_id[valid_files[name].record[0]].append(name)
    expected = [
        (
            record_id,
            len(names),
            names[0],
            len({files[name] for name in names}),
            len({valid_files[name].record for name in names}),
            sum(valid_files[name].size for name in names[1:]),
        )
        for record_id, names in names_by_id.items()
        if len(names) > 1
    ]
    assert_same_rows(deliveries.repeated_id_conflicts(spark, folders[tables]), expected)


@pytest.mark.parametrize("tables", DATASETS)
def test_file_key_profile(spark, folders, tables):
    expected = compute_key_profile(brute_force.read_files(folders[tables]))
    assert_same_rows(deliveries.file_key_profile(spark, folders[tables]), expected)


@pytest.mark.parametrize("tables", DATASETS)
def test_redelivered_files(spark, folders, tables):
    folder = folders[tables]
    model = brute_force.ReferenceModel.of_folder(folder)
    stored_counts = Counter(
        (name, *row) for name, rows in model.children.items() for row in rows
    )
    processed_files = {
        row[0] for row in brute_force.read_table(folder, "processed_files")
    }
    expected = []
    for name, parsed in brute_force.parse_valid_files(
        brute_force.read_files(folder)
    ).items():
        record_id = parsed.record[0]
        if record_id in model.records and name not in processed_files:
            lists = parsed.lists.items()
            element_counts = Counter(
                (table, record_id, value) for table, values in lists for value in values
            )
            expected.append(
                (
                    name,
                    record_id,
                    element_counts.total(),
                    (element_counts & stored_counts).total(),
                )
            )
    assert_same_rows(deliveries.redelivered_files(spark, folder), expected)
