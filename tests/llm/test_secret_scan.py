"""Test the secret scan against Python regexes and a brute-force per-window entropy calculation.

All keys, tokens and passwords in this file are fake test data.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from squadworth.llm import jobs
from squadworth.llm.secret_scan import ENTROPY_RULES, max_window_entropy, scan_secrets
from tests.compare import collect_sorted_rows
from tests.llm.support import physical_plan, write_documents

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
SAMPLE_SECRET = "q7Zp3LxV9mTb2RwK8dYf4HsN6c"
FRAGMENTS = [
    *(
        "token",
        "API_key",
        "apikey",
        "PassWd",
        "secret",
        "to\N{KELVIN SIGN}en",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ),
    *("abc", "hunter22", "AKIA", "Q2W3E4R5", "9f86d081884c", "d", SAMPLE_SECRET),
]


def scan_with_regex(doc_id, text):
    spans = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(label for *_, label in sorted(spans))
    return (
        doc_id,
        *(serialized.count(kind) for kind in PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_job_matches_regex_reference(spark, tmp_path, sample_documents):
    rng = random.Random(1)
    texts = [row["text"] for row in sample_documents] + [
        "".join(rng.choices(FRAGMENTS, k=80)) for _ in range(300)
    ]
    texts += [
        None,
        "",
        "token: token : hunter22",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "😀 token=hunter22 " * 20_000,
    ]
    result_df = jobs.secret_scan(
        spark,
        write_documents(tmp_path, [(*row, None, None) for row in enumerate(texts)]),
    )
    regex_only_rows = [
        (
            *row[:-1],
            ",".join(
                span for span in row[-1].split(",") if not span.startswith("entropy")
            ),
        )
        for row in collect_sorted_rows(result_df)
    ]
    assert regex_only_rows == [scan_with_regex(*row) for row in enumerate(texts)]
    assert not re.search("Python|Exchange", physical_plan(result_df))


@pytest.mark.parametrize("rule", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_max_window_entropy_matches_brute_force(spark, rule):
    def compute_entropy(window):
        return -sum(
            count / rule.window * math.log2(count / rule.window)
            for count in Counter(window).values()
        )

    def compute_max_entropy(text):
        return max(
            compute_entropy(text[start : start + rule.window])
            for start in range(len(text) - rule.window + 1)
        )

    rng = random.Random(2)
    texts = sorted(
        "".join(rng.choices(rule.alphabet[: 1 + i], k=rule.window + i * i % 50))
        for i in range(60)
    )
    result_df = spark.createDataFrame(texts, "string").select(
        "value", max_window_entropy(col("value"), rule)
    )
    assert [entropy for _, entropy in collect_sorted_rows(result_df)] == pytest.approx(
        list(map(compute_max_entropy, texts)), abs=1e-8
    )


def test_detects_high_entropy_secrets_and_respects_allow_list(spark):
    texts = [
        f"é {SAMPLE_SECRET}.",
        f"{'y' * 300}{SAMPLE_SECRET}{'z' * 300}",
        "9F86D081884C7D659A2FEAA0",
        f"{SAMPLE_SECRET}EXAMPLE 3f2504e0-4f89-41d3-9a0c-0305e82c3301 31415926535897932384626 TheQuickBrownFoxJumpsOverLazyDogs",
        None,
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "id int, text string"
    ).selectExpr("*", "1 AS secrets")
    actual_spans = [
        list(map(tuple, spans))
        for _, spans in collect_sorted_rows(scan_secrets(documents_df), "id", "secrets")
    ]
    assert actual_spans == [
        [("entropy_base64", 2, 28)],
        [("entropy_base64", 0, 626)],
        [("entropy_hex", 0, 24)],
        [],
        [],
    ]
    assert (
        len(scan_secrets(documents_df.filter("id = 3"), allow_list=()).first().secrets)
        >= 3
    )
    assert (
        scan_secrets(documents_df.union(documents_df)).count() == 10
        and scan_secrets(documents_df.limit(0)).isEmpty()
    )
