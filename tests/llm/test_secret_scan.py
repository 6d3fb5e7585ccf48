import random
import re
import string

from linegauge.llm.secret_scan import find_common_identifiers, find_secrets
from tests.llm.corpus import make_documents_df, make_edge_case_rows

# All credentials in this module are fake test data.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
CODE = (
    "def connect(settings):\n    client = make_client(settings.host, retries=3)\n    return client.open()\n"
    * 3
)


def make_fake_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def collect_novel_strings(spark, texts: list[str], **options) -> list[list[str]]:
    rows = find_secrets(make_documents_df(spark, enumerate(texts)), **options).collect()
    return [
        [
            texts[row.doc_id][span.start : span.end]
            for span in row.spans
            if span.kind == "novel"
        ]
        for row in rows
    ]


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(6)
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "toKen",
        " = ",
        ':"',
        "=",
        "AKIA",
        "0A1B2C3D",
        "deadbeef",
        "é🙂",
        " ",
    ]
    rows = make_edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(100, 500)
    ]
    for (doc_id, text), row in zip(
        rows, find_secrets(make_documents_df(spark, rows)).collect(), strict=True
    ):
        expected = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        assert row.doc_id == doc_id
        assert [span[:3] for span in row.spans if span.kind != "novel"] == sorted(
            expected, key=lambda span: span[1]
        )


def test_incompressible_strings_are_flagged_only_near_sensitive_keywords(spark):
    keys = [
        make_fake_key(seed, length) for seed in range(20) for length in (16, 24, 40, 80)
    ]
    sensitive_texts = [
        f"{CODE}# é\nheaders = 'Authorization: Bearer {key}'\n{CODE}" for key in keys
    ]
    assert collect_novel_strings(spark, sensitive_texts) == [[key] for key in keys]

    key = keys[2]
    other_texts = [
        f"{CODE}image = '{key}'",
        f"auth('{key}')\nauth('{key}')",
        f"token = '{key}'",
    ]
    assert collect_novel_strings(spark, other_texts) == [[], [key, key], []]


def test_compressible_identifiers_and_placeholders_are_not_flagged(spark):
    values = [
        "get_default_credentials",
        "YOUR_ACCESS_TOKEN_HERE",
        "refreshSessionHandler",
    ]
    values += ["x" * 30, "settings_make_client"]
    assert collect_novel_strings(
        spark, [f"{CODE}auth({value})\n{CODE}" for value in values]
    ) == [[]] * len(values)


def test_common_identifiers_prime_compression_dictionary(spark):
    identifier = "qzvJkwFyxBmpGhd_wub"
    texts = [
        f"auth({identifier})",
        f"use {identifier}",
        f"{identifier} = 1",
        "rare_name",
    ]
    assert find_common_identifiers(make_documents_df(spark, enumerate(texts))) == [
        identifier
    ]
    assert collect_novel_strings(spark, texts, identifiers=[])[0] == [identifier]
    assert collect_novel_strings(spark, texts)[0] == []


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).count() == 0
