"""Tests for secret scanning. All credentials in this file are fake test data."""

import hashlib
import random
import re
import string

from pyspark.sql.functions import col

from motionlake.llm import queries
from motionlake.llm.secret_scan import learn_identifiers, redact, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    make_text,
    make_dirty_documents,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_SAMPLES = [
    'password=abcde passwd : \'abcdef\' é🙂 "API_KEY": "a.b-c=d" ApiKey=123456',
    "token=abc secret=token=abcdef toKen=abcdef ſecret=abcdef token\t=abcdef",
    f"AKIA{'A' * 15} AKIA{'B' * 16} xAKIA{'7' * 30}y {'a' * 23} g{'0f' * 12}G {'A' * 30}",
    f"{make_text(1, 100_000)} token={'ab' * 20}",
]


def random_token(seed: int, length: int) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_pattern_matches(text: str) -> list[tuple[str, int, int]]:
    matches = [
        *[
            ("assign", match)
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        *[
            ("access", match)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        *[
            ("hex", match)
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches], key=lambda span: span[1]
    )


def test_query_matches_reference_regexes(spark, sample_texts, tmp_path):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *SECRET_SAMPLES, *sample_texts.values()])
    make_dirty_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.secret_spans(spark, str(tmp_path))
    actual = collect_by_id(
        result_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = find_pattern_matches(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert actual[doc_id] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_reports_random_strings_only_in_sensitive_contexts(spark):
    templates = [
        "curl -H 'Authorization: Bearer {0}' https://example.org",
        'signing_key := "{0}"; verify(message, "{0}")',
        "db = connect('postgres://admin:{0}@db.example.org/main')",
        make_text(2, 200) + " the passphrase is {0} " + make_text(3, 200),
    ]
    secrets = {doc_id: random_token(doc_id, 20 + doc_id) for doc_id in range(60)}
    leaks = {
        doc_id: templates[doc_id % 4].format(secret)
        for doc_id, secret in secrets.items()
    }
    benign_texts = [
        "key_name = DEFAULT_ENCRYPTION_KEY_IDENTIFIER",
        "auth = createAuthenticationProviderFactory(settings)",
        "Authorization: Bearer insert_your_access_token_here",
        "Authorization: Bearer xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "def zebra_quartz_jukebox(): pass\nsort(key=zebra_quartz_jukebox_value)",
        f"build id {random_token(1, 40)}",
        f"the key\n{random_token(2, 40)}",
    ]
    texts = leaks | dict(enumerate(benign_texts, start=100))
    actual = collect_by_id(scan_secrets(make_dirty_documents(spark, texts)), "spans")
    for doc_id, text in texts.items():
        reported = {text[span["start"] : span["end"]] for span in actual[doc_id][0]}
        assert reported == ({secrets[doc_id]} if doc_id in leaks else set())


def test_detects_private_keys_continuation_lines_prefixed_tokens_and_short_url_passwords(
    spark,
):
    # These keys and passwords are fake test data.
    token = random_token(3, 32)
    body = "\n".join(random_token(seed, 64) for seed in range(9))
    pem_header = "-----BEGIN RSA PRIVATE KEY-----"
    pem_footer = "-----END RSA PRIVATE KEY-----"
    leaks = [
        (f"{pem_header}\n{{}}\n{pem_footer}", f"{body}\nQz8="),
        (f'"{pem_header}\\n{{}}\\n{pem_footer}"', body.replace("\n", "\\n")),
        (f"{pem_header}\n{{}}\nand here it was cut off", body),
        ("api_key:\n{}", token),
        ("signing_key: >-\r\n\r\n" + " " * 60 + "{}", token),
        ('secret = (\n    "{}"\n)', token),
        ("Authorization: Bearer\n {}", token),
        ("use auth_token_{} here", token),
        ("postgres://admin:{}@db.example.org/main", "x7!Qp2$z"),
        ("redis://:{}@cache.example.org", "Zq81k"),
    ]
    benign_texts = [
        f"{pem_header}\ninsert_your_private_key_here\n{pem_footer}",
        f"-----BEGIN CERTIFICATE-----\n{body}\n-----END CERTIFICATE-----",
        f"-----BEGIN PUBLIC KEY-----\n{body}\n-----END PUBLIC KEY-----",
        "use auth_token_expiration_timeout_value here",
        "postgres://admin:password@db.example.org:5432/main",
        "postgres://admin:${DB_PW}@db.example.org/main",
    ]
    texts = dict(
        enumerate(
            [template.format(secret) for template, secret in leaks] + benign_texts
        )
    )
    actual = collect_by_id(scan_secrets(documents(spark, texts)), "spans")
    reported = [
        [text[span["start"] : span["end"]] for span in actual[doc_id][0]]
        for doc_id, text in texts.items()
    ]
    assert reported == [[secret] for _, secret in leaks] + [[]] * len(benign_texts)


def test_learns_corpus_identifiers_but_not_secrets(spark):
    secret = "qzvkxwjmbfhygplnrtdc"
    texts = {
        doc_id: f"kumquat.zephyrus(wombat, key={random_token(doc_id, 24)})"
        for doc_id in range(5)
    }
    texts |= {doc_id: f"Bearer {secret}" for doc_id in range(5, 50)} | {
        99: "key: kumquat_wombat_zephyrus"
    }
    docs_df = documents(spark, texts)
    identifiers = learn_identifiers(docs_df)
    assert identifiers == ["kumquat", "wombat", "zephyrus"]
    before, after = (
        collect_by_id(scan_secrets(docs_df, known_identifiers), "spans")
        for known_identifiers in ([], identifiers)
    )
    assert before[99][0] and not after[99][0] and after[5][0]


def test_redaction_masks_overlapping_spans_once(spark):
    docs_df = documents(
        spark, {1: f"é token={'ab' * 15} and {'0' * 24}.", 2: "plain", 3: None}
    )
    scanned_df = docs_df.join(scan_secrets(docs_df), "doc_id")
    redacted_df = scanned_df.withColumn("text", redact(col("text"), col("spans")))
    assert collect_by_id(redacted_df, "text") == {
        1: ("é [SECRET] and [SECRET].",),
        2: ("plain",),
        3: (None,),
    }
