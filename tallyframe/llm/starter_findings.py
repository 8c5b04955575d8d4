"""Synthetic labelled findings to bootstrap a secret scanner until real labels are available.

Every value is generated from a hash of its row ID. None is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sha2,
    struct,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

_CREDENTIAL_NAMES = (
    "access_token",
    "api key",
    "API_KEY",
    "apiKey",
    "auth",
    "client_secret",
    "DB_PASSWORD",
    "password",
    "private_key",
    "pwd",
    "secret",
    "TOKEN",
    "token",
)
_CHECKSUM_NAMES = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "integrity",
    "md5",
    "request_id",
    "revision",
    "sha256",
    "uuid",
)
_PLAIN_NAMES = (
    "address",
    "class",
    "contact",
    "date",
    "name",
    "Note",
    "order",
    "phone",
    "title",
)
_ASSIGNMENTS = ("=", '="', " = ", ' = "', " = '", ": ", '": "')
_PLACEHOLDERS = (
    "changeme",
    "insert-your-token-here",
    "os.environ.get",
    "placeholder",
    "REPLACE_ME",
    "required",
    "settings.SECRET_KEY",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "YOUR_API_KEY_HERE",
    "0000000000000000",
    "********",
    "$ACCESS_TOKEN",
)
_PATHS = (
    "",
    "",
    "",
    ".env",
    "config/settings.yml",
    "crawl",
    "docs/guide.md",
    "src/client.py",
    "tests/fixtures.py",
    "yarn.lock",
)
_SYLLABLES = (
    "al",
    "an",
    "ber",
    "ch",
    "con",
    "de",
    "eau",
    "en",
    "er",
    "ing",
    "keit",
    "la",
    "ly",
    "ment",
    "nd",
    "ou",
    "que",
    "re",
    "sch",
    "st",
    "th",
    "tion",
    "ung",
    "wh",
)
_WORDS = (
    "account",
    "balance",
    "cache",
    "client",
    "default",
    "factory",
    "handler",
    "index",
    "layout",
    "manager",
    "request",
    "service",
    "static",
    "update",
    "window",
)


def generate_synthetic_findings(spark: SparkSession, n_rows: int = 6000) -> DataFrame:
    """Generate keys, passwords and hard negatives as ``(value, before, after, path, is_secret)``."""
    digests = [sha2(concat_ws(" ", "id", lit(salt)), 512) for salt in range(4)]
    base64 = regexp_replace(F.base64(unhex(concat(*digests))), r"\s", "")
    alphanumeric = translate(base64, "+/=", "")
    base32 = translate(upper(alphanumeric), "0189", "")
    value_length = _seeded_choice([16, 20, 24, 32, 40, 40, 64], "length")
    long_word = _join_seeded_choices(_SYLLABLES, 3, 11, "")
    prose = concat(
        _join_seeded_choices(_WORDS + _SYLLABLES, 2, 6, " "),
        _seeded_choice([" ", ", ", ".\n"], "stop"),
    )
    components_df = spark.range(n_rows).withColumns(
        {
            "hex": left(
                _seeded_choice([digests[0], digests[0], upper(digests[0])], "case"),
                value_length,
            ),
            "random": left(
                _seeded_choice([base64, alphanumeric], "alphabet"), value_length
            ),
            # Mimic the formats of cloud keys, access tokens, JWTs and key files.
            "shaped": _seeded_choice(
                [
                    format_string("AKIA%.16s", base32),
                    format_string("AKIA%.16s", upper(alphanumeric)),
                    format_string("AIza%.35s", alphanumeric),
                    format_string("ghp_%.36s", alphanumeric),
                    format_string("sk_live_%.24s", alphanumeric),
                    format_string(
                        "eyJ%.33s.eyJ%.90s", alphanumeric, reverse(alphanumeric)
                    ),
                    base64,
                ],
                "shape",
            ),
            "password": concat(
                _seeded_choice(
                    [
                        left(alphanumeric, lit(8)),
                        initcap(_join_seeded_choices(_SYLLABLES, 2, 4, "")),
                    ],
                    "stem",
                ),
                _seeded_int(1000, "digits").cast("string"),
                _seeded_choice(["", "!", "#"], "sign"),
            ),
            "word": _seeded_choice(
                [long_word, long_word, initcap(long_word), upper(long_word)], "case"
            ),
            "identifier": _seeded_choice(
                [replace(initcap(_join_seeded_choices(_WORDS, 2, 5, " ")), lit(" "))]
                + [
                    _join_seeded_choices(_WORDS, 2, 5, separator)
                    for separator in "_-./"
                ],
                "style",
            ),
            "number": _seeded_choice(
                [
                    left(
                        translate(digests[0], "abcdef", ""),
                        6 + _seeded_int(16, "digits"),
                    ),
                    _join_seeded_choices(
                        ["0420", "1999", "2024", "5873", "7316"], 3, 5, "-"
                    ),
                    format_string(
                        "%s%d.example.com",
                        _seeded_choice(_WORDS, "host"),
                        _seeded_int(9, "digits"),
                    ),
                ],
                "style",
            ),
            "uuid": regexp_replace(
                left(digests[0], lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
            ),
            "placeholder": _seeded_choice(_PLACEHOLDERS, "placeholder"),
            "prose": prose,
            "credential": _assignment_prefix(prose, _CREDENTIAL_NAMES, _ASSIGNMENTS),
            "spoken": _assignment_prefix(
                prose, ("Bearer", "key", "secret", "token"), (" ", " is ")
            ),
            "checksum": _assignment_prefix(
                prose, _CHECKSUM_NAMES, (*_ASSIGNMENTS, " ", " ", " is ")
            ),
            "field": _assignment_prefix(prose, _PLAIN_NAMES, _ASSIGNMENTS),
            "login": _assignment_prefix(
                prose, ("https://deploy", "mysql://root", "postgres://admin"), (":",)
            ),
        }
    )
    # Each case is (prefix column, value columns, whether the values are secrets in that context).
    cases = [
        ("credential", "hex hex random shaped password password uuid", True),
        ("spoken", "hex random shaped", True),
        ("prose", "shaped shaped random", True),
        ("field", "shaped", True),
        ("login", "password random", True),
        ("credential", "placeholder placeholder identifier", False),
        ("spoken", "word identifier", False),
        ("checksum", "hex hex random uuid", False),
        ("prose", "word word word identifier number number hex uuid", False),
        ("field", "word identifier number password", False),
        ("login", "placeholder", False),
    ]
    findings = [
        struct(
            col(value_col).alias("value"),
            col(prefix_col).alias("before"),
            lit("@db.example.com" if prefix_col == "login" else None)
            .cast("string")
            .alias("after"),
            lit(is_secret).alias("is_secret"),
        )
        for prefix_col, value_cols, is_secret in cases
        for value_col in value_cols.split()
    ]
    default_suffix = _seeded_choice(
        ["", "\n", '" and so on', " for example", ". Then"], "ending"
    )
    findings_df = components_df.select(
        "id", inline(array(_seeded_choice(findings, "case of")))
    )
    after = coalesce("after", default_suffix).alias("after")
    path = _seeded_choice(_PATHS, "path").alias("path")
    return findings_df.select("value", "before", after, path, "is_secret")


def _seeded_int(n: int, *salts: str | Column) -> Column:
    """Return a deterministic integer in ``[0, n)`` by hashing the row ID and ``salts``."""
    return pmod(xxhash64("id", *map(lit, salts)), lit(n)).cast("int")


def _seeded_choice(
    options: Sequence[str | int | Column], *salts: str | Column
) -> Column:
    return get(array(*map(lit, options)), _seeded_int(len(options), *salts))


def _join_seeded_choices(
    options: Sequence[str], min_count: int, max_count: int, separator: str
) -> Column:
    positions = sequence(
        lit(1), min_count + _seeded_int(max_count - min_count + 1, "count")
    )
    return array_join(
        transform(positions, lambda pos: _seeded_choice(options, pos)), separator
    )


def _assignment_prefix(
    prose: Column, names: Sequence[str], separators: Sequence[str]
) -> Column:
    return concat(
        prose, _seeded_choice(names, "name"), _seeded_choice(separators, "sign")
    )
