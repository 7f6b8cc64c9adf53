"""Country and ecosystem lookup tables, with built-in defaults if missing from the warehouse."""

from pyspark.sql import DataFrame

from credlens.execution.frames import create_literal_df
from credlens.schemas import SCHEMAS
from credlens.sources.warehouse import Snapshot

# The base domains of three large providers.
DEFAULT_ECOSYSTEMS = {
    "Google": ("google.com", "gmail.com"),
    "Meta": ("facebook.com", "fb.com", "messenger.com", "instagram.com"),
    "Microsoft": ("live.com", "outlook.com", "hotmail.com", "microsoft.com"),
}

# ISO 3166-1 short names that differ from the JVM's English display names.
ISO_SHORT_NAMES = {
    "AG": "Antigua and Barbuda",
    "BA": "Bosnia and Herzegovina",
    "BL": "Saint Barthélemy",
    "BN": "Brunei Darussalam",
    "BO": "Bolivia, Plurinational State of",
    "BQ": "Bonaire, Sint Eustatius and Saba",
    "CD": "Congo, The Democratic Republic of the",
    "CG": "Congo",
    "CI": "Côte d'Ivoire",
    "CV": "Cabo Verde",
    "FK": "Falkland Islands (Malvinas)",
    "FM": "Micronesia, Federated States of",
    "GS": "South Georgia and the South Sandwich Islands",
    "HK": "Hong Kong",
    "HM": "Heard Island and McDonald Islands",
    "IR": "Iran, Islamic Republic of",
    "KN": "Saint Kitts and Nevis",
    "KP": "Korea, Democratic People's Republic of",
    "KR": "Korea, Republic of",
    "LA": "Lao People's Democratic Republic",
    "LC": "Saint Lucia",
    "MD": "Moldova, Republic of",
    "MF": "Saint Martin (French part)",
    "MM": "Myanmar",
    "MO": "Macao",
    "PM": "Saint Pierre and Miquelon",
    "PN": "Pitcairn",
    "PS": "Palestine, State of",
    "RU": "Russian Federation",
    "SH": "Saint Helena, Ascension and Tristan da Cunha",
    "SJ": "Svalbard and Jan Mayen",
    "ST": "Sao Tome and Principe",
    "SX": "Sint Maarten (Dutch part)",
    "SY": "Syrian Arab Republic",
    "TC": "Turks and Caicos Islands",
    "TR": "Türkiye",
    "TT": "Trinidad and Tobago",
    "TW": "Taiwan, Province of China",
    "TZ": "Tanzania, United Republic of",
    "UM": "United States Minor Outlying Islands",
    "VA": "Holy See (Vatican City State)",
    "VC": "Saint Vincent and the Grenadines",
    "VE": "Venezuela, Bolivarian Republic of",
    "VG": "Virgin Islands, British",
    "VI": "Virgin Islands, U.S.",
    "VN": "Viet Nam",
    "WF": "Wallis and Futuna",
}


def load_country_names(tables: Snapshot) -> DataFrame:
    """Return the ``countries`` table, falling back to ISO 3166 codes and English short names."""
    if "countries" in tables:
        return tables["countries"]
    locale = tables.spark._jvm.java.util.Locale
    codes = locale.getISOCountries()
    english_locale = locale.ENGLISH
    jvm_names = {
        code: locale("", code).getDisplayCountry(english_locale) for code in codes
    }
    return create_literal_df(
        tables.spark, (jvm_names | ISO_SHORT_NAMES).items(), SCHEMAS["countries"]
    )


def ecosystem_domains(tables: Snapshot) -> DataFrame:
    """Return the ``ecosystem_domains`` table, falling back to ``DEFAULT_ECOSYSTEMS``."""
    if "ecosystem_domains" in tables:
        return tables["ecosystem_domains"]
    rows = [
        (domain, name)
        for name, domains in DEFAULT_ECOSYSTEMS.items()
        for domain in domains
    ]
    return create_literal_df(tables.spark, rows, SCHEMAS["ecosystem_domains"])
