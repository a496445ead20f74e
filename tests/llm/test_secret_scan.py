"""Tests for secret scanning. All keys, tokens and passwords are fake and grant no access."""

import base64
import hashlib
import re
import textwrap

from hypothesis import given
from hypothesis import strategies as st

from paddock.llm.key_formats import OPENSSH_MAGIC, is_private_key
from paddock.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    mask_secrets,
    secret_report,
)
from tests.llm.made_up import (
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    write_tables,
)

RANDOM_BYTES = TextGenerator(0).randbytes(200)


def der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data):
    return f"-----BEGIN {label}-----\n{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def token(header, signature_length):
    parts = (header, b'{"sub":"nobody"}', RANDOM_BYTES[:signature_length])
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM_IDENTIFIER = der(0x30, der(0x06, b"\x2b\x65\x70"))
RSA_KEY = der(0x30, der(0x02, b"\0"), *[der(0x02, RANDOM_BYTES[:65])] * 8)
EC_KEY = der(
    0x30,
    der(0x02, b"\1"),
    der(0x04, RANDOM_BYTES[:32]),
    der(0xA0, der(0x06, b"\x2b\x81\x04\x00\x0a")),
)
PKCS8_KEY = der(
    0x30,
    der(0x02, b"\0"),
    ALGORITHM_IDENTIFIER,
    der(0x04, der(0x04, RANDOM_BYTES[:32])),
)
PUBLIC_KEY = der(0x30, ALGORITHM_IDENTIFIER, der(0x03, b"\0" + RANDOM_BYTES[:32]))
SSH_KEY = (
    OPENSSH_MAGIC
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(RANDOM_BYTES[:51], RANDOM_BYTES[:136])
)


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    generator = TextGenerator(1)
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        *"=: '\"😀\n",
        "AKIA",
        "MADEUP",
        "0123abcd" * 2,
    ]
    documents = generator.numbered(
        "".join(generator.choices(fragments, k=size))
        for size in [*[150] * 200, 100_000]
    )
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    reference_patterns = [
        (f"(?ai){assignment_pattern}", 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    ]
    actual = collect_by_doc_id(secret_report(spark, write_tables(tmp_path, documents)))
    for doc_id, text in documents:
        spans = sorted(
            (match.start(), kind, match.end())
            for kind, (pattern, group, min_length) in enumerate(reference_patterns)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(
            f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        counts = {f"n_{kind}": serialized_spans.count(kind) for kind in PATTERN_KINDS}
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual[doc_id] == {
            "doc_id": doc_id,
            **counts,
            "base_sha256": digest,
            "spans": serialized_spans,
        }


def test_reports_only_structurally_valid_candidates(spark):
    expected_kinds = {
        encode_pem("RSA PRIVATE KEY", RSA_KEY): "private_key",
        encode_pem("RSA PRIVATE KEY", RSA_KEY).replace("\n", "\\n"): "private_key",
        encode_pem("OPENSSH PRIVATE KEY", SSH_KEY): "private_key",
        textwrap.fill(b64(RSA_KEY), 76): "private_key",
        b64(PKCS8_KEY): "private_key",
        EC_KEY.hex().upper(): "private_key",
        token(b'{"alg":"HS256","typ":"JWT"}', 32): "signed_token",
        b64(encode_pem("PRIVATE KEY", PKCS8_KEY).encode()): "encoded",
        b64(b"user = nobody, password = made-up-for-a-test").encode().hex(): "encoded",
        encode_pem("PUBLIC KEY", PUBLIC_KEY): None,
        encode_pem("RSA PRIVATE KEY", RSA_KEY[:-1]): None,
        encode_pem(
            "RSA PRIVATE KEY", RSA_KEY.replace(b"\x02\x41", b"\x02\x42", 1)
        ): None,
        encode_pem("OPENSSH PRIVATE KEY", SSH_KEY + b"x"): None,
        token(b'{"alg":"HS256","typ":"JWT"}', 33): None,
        token(b'["alg", "is no key here"]', 32): None,
        b64(b"nothing but a harmless sentence, encoded all the same"): None,
        b64(RANDOM_BYTES): None,
        "A" * 300_000: None,
    }
    actual = collect_by_doc_id(
        find_secrets(
            create_documents_df(
                spark,
                [
                    (n, f"😀 see.{candidate}\nand on")
                    for n, candidate in enumerate(expected_kinds)
                ],
            )
        )
    )
    for doc_id, (candidate, kind) in enumerate(expected_kinds.items()):
        validated_spans = [
            tuple(span.values())
            for span in actual[doc_id]["secrets"]
            if span["kind"] not in PATTERN_KINDS
        ]
        assert validated_spans == (
            [(kind, 6, 6 + len(candidate))] if kind else []
        ), candidate


@given(
    st.recursive(
        st.binary(max_size=3),
        lambda inner: st.builds(der, st.sampled_from(b"\2\4\6\x30"), inner, inner),
    )
)
def test_key_parsers_handle_arbitrary_bytes(data):
    assert is_private_key(data) in (False, True) and not is_private_key(
        OPENSSH_MAGIC + data
    )


def test_masking_merges_overlapping_findings(spark):
    texts = [f'é token = "{"ab" * 20}" and AKIA{"X" * 16}.', "nothing", None]
    actual = collect_by_doc_id(
        mask_secrets(create_documents_df(spark, list(enumerate(texts))), "?")
    )
    assert [actual[doc_id]["text"] for doc_id in range(3)] == [
        'é ?" and ?.',
        "nothing",
        None,
    ]


def test_masking_handles_large_credential_dump(spark):
    # These passwords are fake test data.
    dump = "".join(f"é{i} password=made-up-{i}\n" for i in range(60_000))
    masked = collect_by_doc_id(
        mask_secrets(create_documents_df(spark, [(1, dump)]), "?")
    )[1]
    assert masked["text"].splitlines() == [f"é{i} ?" for i in range(60_000)]
    assert len(masked["secrets"]) == 60_000
