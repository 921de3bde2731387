"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import ipaddress
import re

import pyarrow as pa
import pytest

from paperlake.llm import queries
from paperlake.llm.person_names import GENDER_OF_NAME, script_of
from paperlake.llm.pii import replace_personal_data
from paperlake.llm.pii_detection import digits_of, find_mentions, luhn_remainder
from paperlake.llm.pii_surrogates import SurrogateGenerator, format_surrogate
from tests.comparison import collect_rows, values
from tests.llm.helpers import make_df, read_table_rows

KEY = b"made up for the tests"

# Synthetic entities mapped to their expected PII type.
ENTITIES = {
    "Jo.Roe77@mail.example.org": "email",
    "почта@пример.example": "email",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0123": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "000-12-3456": "ssn",
    "221b Old Vexler Road": "street",
    "12, rue de la Vexlère": "street",
    "Calle del Okono 7": "street",
    "Vexlerstraße 48": "street",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370": "ipv6",
    "AKIA" + "MADEUP00" * 2: "secret",
}


def find_text_mentions(text):
    return find_mentions(pa.array([text]))[0]


def shape(text):
    return [
        (script_of(char), char.isupper()) if char.isalnum() else char for char in text
    ]


def pseudonymize_texts(spark, texts, key=KEY):
    result_df = replace_personal_data(make_df(spark, list(enumerate(texts))), key)
    return [text for _, text in values(result_df, "doc_id", "text")]


def test_query_replaces_all_entities_and_preserves_other_text(spark, export_dir):
    pattern = re.compile(
        r"\w[\w.]*@[\w.]+\w|\d{16}|(?:\d+\.){3}\d+|\(\d{3}\) \d{3}-\d{4}|[0-9a-fA-F]{18,}|AKIA\w{16}"
    )
    results = {
        row["doc_id"]: row
        for row in collect_rows(queries.pseudonymised_documents(spark, export_dir))
    }
    for row in read_table_rows(export_dir, "documents"):
        result, entities = results[row["doc_id"]], pattern.findall(row["text"] or "")
        assert result["n_replaced"] == len(entities)
        assert not any(value in result["text"] for value in entities)
        spans = [range(span["start"], span["end"]) for span in result["surrogates"]]
        char_pairs = enumerate(
            zip(row["text"] or "", result["text"] or "", strict=True)
        )
        assert all(
            any(offset in span for span in spans)
            for offset, (old, new) in char_pairs
            if old != new
        )


@pytest.mark.parametrize("written, kind", ENTITIES.items())
def test_surrogate_preserves_entity_type_format_and_script(written, kind):
    [mention] = find_text_mentions(f"see {written}, then")
    assert (mention.start, mention.end, mention.kind) == (4, 4 + len(written), kind)
    for attempt in range(12):
        surrogate = format_surrogate(
            written,
            kind,
            mention.value,
            SurrogateGenerator(KEY).propose(kind, mention.value, attempt),
        )
        assert surrogate != written and shape(surrogate) == shape(written)
        assert [detected[:3] for detected in find_text_mentions(surrogate)] == [
            (0, len(written), kind)
        ]
        assert kind != "card" or luhn_remainder(digits_of(surrogate)) == luhn_remainder(
            mention.value
        )


@pytest.mark.parametrize("text", ['api_key = "%s".', "PASSWORD=%s next", "token: %s."])
def test_detects_only_the_value_in_credential_assignment(text):
    assert [mention.value for mention in find_text_mentions(text % "made-up-123")] == [
        "made-up-123"
    ]


def test_ordinary_text_has_no_mentions():
    assert not find_text_mentions(
        "On 2024-01-15 at 12:30:45, version 1.2.3.4.5 and 999.1.1.1 cost 1,234,567.89 in New York. The secret: "
        "patience. Meet @noon about std::vector, ISBN 9781234567897, pi 3.1415926535897932 and Anna alone. "
        "Wall Street fell 3 points, and 12 Students took the road to Plaza hotels."
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    latin, titled_name, cyrillic, greek = pseudonymize_texts(
        spark,
        [
            "Maria Vexler met Peter Vexler and Ms. Zuri Okono . Maria thanked VEXLER",
            "Mr. Vexler",
            "Иван Горелкин и Ольга Горелкина",
            "Ελένη Βραχάκη",
        ],
    )
    (
        maria,
        vexler,
        _,
        peter,
        vexler_repeat,
        _,
        _,
        zuri,
        okono,
        _,
        maria_repeat,
        _,
        vexler_upper,
    ) = latin.split()
    assert (GENDER_OF_NAME[maria.lower()], GENDER_OF_NAME[peter.lower()]) == (
        "female",
        "male",
    ) and zuri.endswith("ina")
    assert (maria_repeat, vexler_repeat, vexler_upper, titled_name) == (
        maria,
        vexler,
        vexler.upper(),
        f"Mr. {vexler}",
    )
    assert (
        len(
            {
                maria,
                vexler,
                peter,
                zuri,
                okono,
                "Maria",
                "Vexler",
                "Peter",
                "Zuri",
                "Okono",
            }
        )
        == 10
    )

    ivan, male_surname, _, olga, female_surname = cyrillic.split()
    assert (GENDER_OF_NAME[ivan.lower()], GENDER_OF_NAME[olga.lower()]) == (
        "male",
        "female",
    )
    assert (
        female_surname == f"{male_surname}а"
        and "Горелкин" not in cyrillic
        and set(map(script_of, cyrillic.split())) == {"CYRILLIC"}
    )
    assert (
        set(map(script_of, greek.split())) == {"GREEK"}
        and greek.endswith("άκη")
        and "Βραχάκη" not in greek
    )


def test_surrogate_is_consistent_across_formats_and_depends_on_key(spark):
    texts = ["+1 (202) 555-0143 ab@example.org", "202-555-0143 AB@EXAMPLE.ORG"]
    (first_phone, first_email), (second_phone, second_email) = (
        text.rsplit(" ", 1) for text in pseudonymize_texts(spark, texts)
    )
    assert (
        digits_of(first_phone) == "1" + digits_of(second_phone)
        and first_email.upper() == second_email
    )
    assert first_email not in pseudonymize_texts(spark, texts, b"another key")[0]


def test_address_surrogate_preserves_street_type_across_documents(spark):
    first, second = pseudonymize_texts(
        spark, ["Send it to 48 Vexler Lane today", "48 Vexler Lane or 49 Vexler Lane"]
    )
    same_address, other_address = second.split(" or ")
    assert first == f"Send it to {same_address} today" and same_address != other_address
    assert same_address.endswith(" Lane") and "Vexler" not in second


def test_surrogates_are_unique_and_disjoint_from_originals_when_format_is_exhausted(
    spark,
):
    addresses = [
        ".".join(digits) for digits in map(str, range(1111, 7000)) if "0" not in digits
    ]
    assert 2 * len(addresses) > 9**4
    combined_text, *surrogates = pseudonymize_texts(
        spark, [" ".join(addresses), *addresses]
    )
    assert combined_text.split() == surrogates
    assert len(set(map(ipaddress.ip_address, surrogates))) == len(addresses) and set(
        surrogates
    ).isdisjoint(addresses)


def test_handles_edge_case_rows(spark):
    long_text = f"{'a' * 500_000} {'word. 12 ' * 100_000}{'.' * 100_000} ab@example.org"
    rows = [
        (1, None),
        (2, ""),
        (None, "ab@example.org"),
        (None, "ab@example.org"),
        (3, long_text),
    ]
    docs_df = make_df(spark, rows).selectExpr(
        "*", "'x' surrogates", "'y' result", "'z' document"
    )
    result_df = replace_personal_data(docs_df, KEY)
    assert result_df.columns == docs_df.columns
    (_, surrogate, _), *remaining_rows = values(result_df, "doc_id", "text", "result")
    assert surrogate != "ab@example.org"
    expected_long_text = long_text.replace("ab@example.org", surrogate)
    assert remaining_rows == [
        (None, surrogate, "y"),
        (1, None, "y"),
        (2, "", "y"),
        (3, expected_long_text, "y"),
    ]
    assert replace_personal_data(docs_df.limit(0), KEY).collect() == []
