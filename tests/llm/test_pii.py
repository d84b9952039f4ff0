"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

from loadgate.llm import queries
from loadgate.llm.pii import find_personal_data, redact
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    read_sample_rows,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_scan(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    return (
        doc_id,
        *(serialized.count(kind) for kind in REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def detect_spans(spark, texts, **options):
    rows = (
        find_personal_data(make_documents(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, text[s.start : s.end], s.score) for s in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_matches_reference_regex_scan(spark, data_dir, tmp_path):
    rng = random.Random(0)
    fragments = [*"@.-+_ ()é😀a\n", "a@b.c", "1.2.3", ".255", ".256", "000000000007"]
    fragments += ["4111 1111 1111 1111", "+1 555", "0199"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text") + list(
        enumerate([*EDGE_CASE_TEXTS[:-1], *texts], 5000)
    )
    rows += [rows[-1], (None, "a@b.c_d@e.f")]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.personal_data(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))
    assert_same_rows(
        report_df.drop("spans"), [reference_pii_scan(*row) for row in rows]
    )


def test_validates_checksums_and_adjusts_score_for_context(spark):
    cases = {
        "4111111111111111": [("card", "4111111111111111", 0.7)],
        "Visa: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "4111111111111111 is my order": [("card", "4111111111111111", 0.55)],
        f"card{' ' * 41}4111111111111111 discard": [("card", "4111111111111111", 0.7)],
        "card 4111111111111112": [],
        "to GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
        ],
        "IBAN DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE88370400440532013000": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN 666-45-6789": [],
        "123-45-6789": [],
        "DNI 12345678Z": [("dni", "12345678Z", 0.7)],
        "DNI 12345678A": [],
    }
    assert dict(zip(cases, detect_spans(spark, list(cases)))) == cases
    assert detect_spans(spark, ["123-45-6789"], min_score=0.3) == [
        [("ssn", "123-45-6789", 0.4)]
    ]


def test_iban_span_uses_country_specific_length(spark):
    # Example IBANs, not real accounts.
    ibans = [
        "BE68 5390 0754 7034",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
        "NO9386011117947",
    ]
    suffixes = [" 250 EUR", " ASAP", ""]
    texts = [f"Pay {iban}{suffix}" for iban in ibans for suffix in suffixes]
    redacted_df = redact(make_documents(spark, list(enumerate(texts)))).select(
        "doc_id", "text"
    )
    assert_same_rows(
        redacted_df,
        enumerate(f"Pay [IBAN]{suffix}" for suffix in suffixes * len(ibans)),
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 300_000 + ".1",
        "1 " * 100_000,
        "+1" + " " * 300_000,
        "a@b" + ".c" * 100_000,
    ]
    texts.append("é a@b.c " * 20_000)
    assert list(map(len, detect_spans(spark, texts))) == [0, 0, 0, 0, 1, 20_000]
    assert (
        redact(make_documents(spark, [(1, texts[-1])])).first().text
        == "é [EMAIL] " * 20_000
    )


def test_redaction_preserves_non_pii_content(spark):
    cases = {
        "😀 ann@example.com,é 10.0.0.1\n": "😀 [EMAIL],é [IP]\n",
        "x.10.0.0.1.y.4111111111111111@example.com!": "[EMAIL]!",
        "+1 (202) 555-0100@example.com ok": "[PHONE] ok",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    input_df, expected_df = (
        make_documents(spark, list(enumerate(texts)))
        for texts in (cases, cases.values())
    )
    assert_same_rows(redact(input_df), expected_df)


def test_empty_table(spark):
    assert detect_spans(spark, []) == redact(make_documents(spark, [])).collect() == []
