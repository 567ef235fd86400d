"""Pseudonyms are reversible and preserve format, validity and linkability. All PII and secrets here are synthetic."""

import ipaddress
import re
from datetime import datetime
from itertools import product

from pyspark.sql.functions import array, array_distinct, col, length, lit, size, struct

from blotter.llm.pseudonyms import (
    SECRET_CONFIG_KEY,
    permute,
    pseudonymise,
    pseudonymised_documents,
)
from blotter.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, final_plan, sample_dir, to_tuples

SECRET = "made up"
VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
    ],
    "phone": [
        "+1 (212) 555-0123",
        "212-555-0123",
        "+12125550123",
        "+44 20 7946 0958",
        "+1 152 555 0123",
    ],
    "ssn": ["123-45-6789", "899-99-9999", "001-01-0001", "667-01-0001"],
    "ipv4": ["192.0.2.55", "255.255.255.255", "10.0.0.1"],
    "email": ["Jo.Doe-7@example.org", "jo.doe-7@example.org"],
    "date": [
        "1984-02-29",
        "02/29/1984",
        "29.02.1984",
        "February 29, 1984",
        "29 February 1984",
        "2099-12-31",
    ],
}
INVALID_PII = [
    "4111111111111112",
    "ab4111111111111111",
    "0.4111111111111111",
    "GB83WEST12345698765432",
    "112-555-0123",
    "666-12-3456",
    "123-00-4567",
    "256.1.1.1",
    "1.2.3.4.5",
    "1983-02-29",
    "1899-12-31",
    "Version 2.0 of 1984",
]


def pseudonymise_texts(spark, texts, secret=SECRET, **options):
    rows = sorted(
        to_tuples(pseudonymise(make_df(spark, enumerate(texts)), secret, **options))
    )
    return [text for _, text, _ in rows], [
        [entry["kind"] for entry in replacements] for _, _, replacements in rows
    ]


def digits(value):
    return re.sub(r"\D", "", value)


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def passes_luhn(card):
    doubled = "".join(
        str(int(digit) * (1 + index % 2))
        for index, digit in enumerate(reversed(digits(card)))
    )
    return sum(map(int, doubled)) % 10 == 0


def test_pseudonyms_are_format_preserving_consistent_and_reversible(spark):
    values = [value for examples in VALID_PII.values() for value in examples]
    texts = [f"see {value}." for value in values]
    pseudonymised, kinds = pseudonymise_texts(spark, texts)
    assert kinds == [[kind] for kind, examples in VALID_PII.items() for _ in examples]
    assert pseudonymise_texts(spark, pseudonymised, undo=True) == (texts, kinds)
    assert not set(pseudonymised) & {
        *texts,
        *pseudonymise_texts(spark, texts, "another")[0],
    }

    pseudonyms = {
        kind: [pseudonymised[values.index(value)][4:-1] for value in examples]
        for kind, examples in VALID_PII.items()
    }
    assert all(
        list(map(shape, pseudonyms[kind])) == list(map(shape, VALID_PII[kind]))
        for kind in VALID_PII.keys() - {"date"}
    )
    assert (
        all(map(passes_luhn, pseudonyms["card"]))
        and len(set(map(digits, pseudonyms["card"][:3]))) == 1
    )
    assert pseudonyms["iban"][0] == pseudonyms["iban"][1].replace(" ", "")
    assert (
        int(
            "".join(
                str(int(symbol, 36))
                for symbol in pseudonyms["iban"][0][4:] + pseudonyms["iban"][0][:4]
            )
        )
        % 97
        == 1
    )
    assert len(
        {digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}
    ) == 1 and pseudonyms["phone"][3].startswith("+44")
    assert all(map(ipaddress.IPv4Address, pseudonyms["ipv4"]))
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1] and pseudonyms[
        "email"
    ][1].endswith("@example.org")
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_detects_pii_adjacent_to_other_pii_or_numbers(spark):
    values = [
        (kind, value) for kind, examples in VALID_PII.items() for value in examples
    ]
    values += [(None, value) for value in (*INVALID_PII, "7", "2024", "ABCD")]
    pairs = list(product(values, repeat=2))
    texts = [" ".join(value for _, value in pair) for pair in pairs]
    pseudonymised, kinds = pseudonymise_texts(spark, texts)
    expected_kinds = [[kind for kind, _ in pair if kind] for pair in pairs]
    assert (
        "; ".join(
            text
            for text, actual, expected in zip(texts, kinds, expected_kinds)
            if actual != expected
        )
        == ""
    )
    assert pseudonymise_texts(spark, pseudonymised, undo=True)[0] == texts


def test_leaves_invalid_pii_unchanged(spark):
    assert pseudonymise_texts(spark, INVALID_PII) == (
        INVALID_PII,
        [[]] * len(INVALID_PII),
    )


def test_permute_is_bijective_with_few_fixed_points(spark):
    radixes = {7: col("id") % 7, 10: col("id") / 7 % 10, 3: col("id") / 70}
    symbols = [
        struct(value.cast("int").alias("value"), lit(n).alias("radix"))
        for n, value in radixes.items()
    ]
    pairs = to_tuples(
        spark.range(210).select(
            array(symbols)["value"], permute(array(symbols), SECRET)["value"]
        )
    )
    assert sorted(after for _, after in pairs) == sorted(before for before, _ in pairs)
    assert sum(before == after for before, after in pairs) < 8


def test_handles_edge_case_and_long_documents(spark):
    long_text = (
        f"{generate_text(1, 100_000)} {'9' * 100_000} {'a.' * 50_000} "
        + "192.0.2.55, " * 500
    )
    docs_df = with_conflicting_columns(
        make_df(spark, [*EDGE_CASE_DOCUMENTS, (1, long_text)])
    ).withColumn("replacements", lit(1))
    result_df = pseudonymise(docs_df, SECRET)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.where(~col("doc_id").eqNullSafe(1)).select("doc_id", "text"),
        EDGE_CASE_DOCUMENTS,
    )
    metrics = length("text"), size("replacements"), size(array_distinct("replacements"))
    assert_rows(
        result_df.where("doc_id = 1").select(*metrics), [(len(long_text), 500, 1)]
    )
    assert pseudonymise(make_df(spark, []), SECRET).isEmpty()


def test_job_replaces_only_pii_in_sample_documents(spark):
    pii_pattern = re.compile(
        r"\b[2-6]\d{15}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|[\w.]+@[\w.]+"
    )
    with temporary_settings(spark, {SECRET_CONFIG_KEY: SECRET}):
        result_df = pseudonymised_documents(spark, sample_dir("sf0.01"))
    assert not re.search("Python|Arrow|Pandas|Exchange", final_plan(result_df))
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    for row in read_sample_rows("sf0.01", "documents"):
        values = [
            value
            for value in pii_pattern.findall(row["text"])
            if not value.isdigit() or passes_luhn(value)
        ]
        actual = results_by_id[row["doc_id"]]
        assert actual.n_replaced == len(values) and not any(
            value in actual.text for value in values
        )
        assert pii_pattern.sub("", actual.text) == pii_pattern.sub("", row["text"])
    assert sum(row.n_replaced for row in results_by_id.values()) > 50
