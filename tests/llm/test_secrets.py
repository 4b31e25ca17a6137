"""Tests for secret detection patterns and the assignment lexer. All credentials are fake."""

import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ledgerlens.llm.secrets import LITERAL, find_secrets, redact_secrets, scan
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows


def find_literals(text: str) -> list[str]:
    (findings,) = scan(pa.array([text]), 0.5)
    return [
        text[finding.start : finding.end]
        for finding in findings
        if finding.kind == LITERAL
    ]


def find_reference_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *m.span(2))
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_pattern_findings_match_reference_regexes(spark):
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "to\u212aen",
        "ſecret",
        "AKIA",
        "Z9" * 8,
        "😀",
    ]
    fragments += [
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "abc",
        "0f" * 6,
        "x" * 5,
        "token=",
        "secret: ",
    ]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    rows = [*enumerate([*texts, "é " * 10**6 + "token=abcdef"]), *make_edge_case_rows()]
    actual = [
        (doc_id, [finding[:3] for finding in findings if finding.kind != LITERAL])
        for doc_id, findings in find_secrets(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_reference_matches(text or "")) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        ('a = "Tr0ub4dor&3"\nb = a\ndb_pwd = b', ["Tr0ub4dor&3"]),
        (
            "one = 'sk-a1'; two = 'b2!'\nconst accessKey = one + '-' + two;",
            ["sk-a1", "b2!", "-"],
        ),
        ('pw = "x7!"\npw += "Qr9#"\nself.passphrase: str = pw', ["x7!", "Qr9#"]),
        ("BASE=h4nd!Out9\nexport DB_PASS=${BASE}", ["h4nd!Out9"]),
        (
            '{"client-credentials": "two words \\" 1", "user": "someone"}',
            ['two words \\" 1'],
        ),
        ("db:\n  pwd: s3cr3t!x  # rotate\n  host: example.org", ["s3cr3t!x"]),
        ("$conf['privateKey'] => 'ab!cd#12';", ["ab!cd#12"]),
        ("signingKey := `line 1\nline 2`", ["line 1\nline 2"]),
        ("<user>someone</user><password>op3n!up</password>", ["op3n!up"]),
        ('url = "Server=db;Pwd=f!sh&chips;"\nlink = "Pwd=k!te-77;"', ["k!te-77"]),
        ('a = "Tr0ub4dor&3"\na = input()\npwd = a', []),
        ('pwd = os.environ["DB_PWD"]\npwd = "${DB_PWD}"\npwd = "<your password>"', []),
        (
            'pwd_file = "/etc/app/pwd"\ngreeting = "Tr0ub4dor&3"\ncompass = "n0rth!west"',
            [],
        ),
        ('if pwd == "!guess1": sort_key = "surname"', []),
        ("Mind the pass: avalanches are common in spring.", []),
    ],
)
def test_literals_are_scored_by_assignment_target_names(text, secrets):
    assert find_literals(text) == secrets


@pytest.mark.parametrize(
    "unit",
    [
        'pwd = pwd + pwd + "ab1!"\n',
        "a-",
        'a="',
        "a=`b` + ",
        "x: ",
        'a="""\\',
        "a>",
        " ",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_literals("pwd=" + unit * 30_000)
    assert time.process_time() - start_time < 10


def test_redaction_replaces_only_detected_secrets(spark):
    raw_text = f'a = "op3n!up"; pwd = a; token = "{"0f" * 20}" end'
    redacted_text = 'a = "[REDACTED]"; pwd = a; token = "[REDACTED]" end'
    df = documents(spark, [(1, raw_text), *make_edge_case_rows()]).withColumn(
        "n_chars", lit(-(2**40))
    )
    redacted_df = redact_secrets(df, length_column="n_chars")
    assert redacted_df.dtypes == df.dtypes
    expected = [
        (1, redacted_text, len(redacted_text)),
        *((*row, -(2**40)) for row in make_edge_case_rows()),
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == sort_rows(
        expected
    )
    assert scan(pa.array([redacted_text]), 0.5) == [[]]


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_sorted_rows(operator(documents(spark, []))) == []
