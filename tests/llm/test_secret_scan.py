"""Secret scanning tests. All keys, tokens and passwords are synthetic, not real credentials."""

import base64
import hashlib
import json
import random
import re

from loadgate.llm import queries
from loadgate.llm.secret_scan import find_secrets
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_sample_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
P, Q = 2**521 - 1, 2**607 - 1


def encode_der(tag, *contents):
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def der_algorithm_identifier(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def ascii_armor(data, headers="", checksum=""):
    body = base64.encodebytes(data).decode()
    return f"-----BEGIN MADE UP KEY-----\n{headers}{body}{checksum}-----END MADE UP KEY-----"


def build_openpgp_packets(header_hex, size, version=4, algorithm_id=1):
    """Build an OpenPGP key packet with a ``size``-byte body, followed by a User ID packet."""
    return (
        bytes.fromhex(header_hex)
        + bytes([version, 0, 0, 0, 0, algorithm_id]).ljust(size, b"\xaa")
        + b"\xb4\x06nobody"
    )


def encode_jwt(header, claims, signature):
    parts = (json.dumps(header).encode(), json.dumps(claims).encode(), signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_PRIVATE_KEY = encode_der(0x30, integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11))
KEYS = {
    "rsa_key": RSA_PRIVATE_KEY,
    "dsa_key": encode_der(0x30, integers(0, 2 * P + 1, P, 2, 4, 2)),
    "ec_key": encode_der(0x30, integers(1), encode_der(4, bytes(range(200, 232)))),
    "pkcs8_key": encode_der(
        0x30,
        integers(0),
        der_algorithm_identifier("2a864886f70d010101"),
        encode_der(4, RSA_PRIVATE_KEY),
    ),
    "encrypted_key": encode_der(
        0x30, der_algorithm_identifier("2a864886f70d01050d"), encode_der(4, bytes(64))
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(encode_ssh_strings(b"ssh-ed25519"), bytes(64)),
    "openpgp_key": build_openpgp_packets("950100", 256),
}
ENCRYPTED_PEM_HEADERS = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"


def confirmed(spark, texts):
    rows = (
        find_secrets(make_documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in row.spans if s.confirmed]
        for text, row in zip(texts, rows)
    ]


def reference_secret_scan(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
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


def test_matches_reference_regex_scan(spark, data_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"=: '\"é😀\n",
        "Token",
        "to\u212aen",
        "API_key",
        "passwd=",
        "AKIA",
        "ABCD1234",
        "abcdef012345",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text") + list(
        enumerate([*EDGE_CASE_TEXTS, *texts], 5000)
    )
    rows += [rows[-1], (None, RSA_PRIVATE_KEY.hex())]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.leaked_secrets(spark, str(tmp_path))
    assert_same_rows(
        report_df.drop("spans"), [reference_secret_scan(*row) for row in rows]
    )


def test_keys_are_confirmed_in_every_encoding(spark):
    expected = [
        (kind, encoded)
        for kind, key in KEYS.items()
        for encoded in (
            ascii_armor(key),
            ascii_armor(key).replace("\n", "\\n"),
            base64.b64encode(ascii_armor(key).encode()).decode(),
            base64.encodebytes(key).decode().rstrip(),
            base64.urlsafe_b64encode(key).decode().rstrip("="),
            key.hex().upper(),
        )
    ]
    expected.append(("jwt", encode_jwt({"alg": "HS256"}, {"sub": "nobody"}, bytes(32))))
    assert confirmed(spark, [f"é😀 {encoded}\nnext" for _, encoded in expected]) == [
        [span] for span in expected
    ]


def test_confirms_armored_keys_with_headers_and_checksum(spark):
    size_by_header = {
        "9458": 88,
        "950100": 256,
        "9600000100": 256,
        "c558": 88,
        "c5c040": 256,
        "c5ff00002400": 9216,
    }
    armor_headers = "Version: Made Up 1.0\nComment: https://example.com/a-b\n\n"
    blocks = [
        (
            "openpgp_key",
            ascii_armor(build_openpgp_packets(*spec), armor_headers, "=AbC1\n"),
        )
        for spec in size_by_header.items()
    ]
    blocks.append(
        ("encrypted_key", ascii_armor(b"\x30\xff" * 64, ENCRYPTED_PEM_HEADERS))
    )
    expected = [
        (kind, block.replace("\n", eol))
        for kind, block in blocks
        for eol in ("\n", "\r\n", "\\n", "\n  ")
    ]
    assert confirmed(spark, [f"é😀 {block}\nnext" for _, block in expected]) == [
        [span] for span in expected
    ]


def test_malformed_secrets_and_public_keys_are_not_confirmed(spark):
    rng = random.Random(1)
    malformed_keys = [
        RSA_PRIVATE_KEY[:-1],
        RSA_PRIVATE_KEY + b"\0",
        encode_der(0x30),
        encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11)),
    ]
    public_key = encode_der(
        0x30,
        der_algorithm_identifier("2a864886f70d010101"),
        encode_der(3, encode_der(0x30, integers(P * Q, 65537))),
    )
    noise = [b"\x30" + rng.randbytes(rng.randrange(200)) for _ in range(2000)]
    texts = [
        ascii_armor(data)
        for data in (*malformed_keys, public_key, KEYS["openssh_key"][:-9], *noise)
    ]
    texts += [
        encode_jwt(header, {}, bytes(33))
        for header in ({"alg": "HS256"}, {"alg": []}, {"typ": "JWT"})
    ]
    valid_key = KEYS["openpgp_key"]
    public_packet = build_openpgp_packets("990100", 256)
    unsupported = build_openpgp_packets("9458", 88, version=9), build_openpgp_packets(
        "9458", 88, algorithm_id=99
    )
    texts += [
        ascii_armor(data)
        for data in (
            public_packet,
            *unsupported,
            valid_key[:-1],
            valid_key[:-8],
            valid_key + b"\0\0",
        )
    ]
    texts += [
        ascii_armor(b"\xff" * size, ENCRYPTED_PEM_HEADERS) for size in (0, 16, 127)
    ]
    texts += ["-----BEGIN A-----\nComment: " * 20_000]
    texts += [
        "ey" * 200_000,
        "-----BEGIN A-----" * 20_000,
        ("A" * 64 + "\n") * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    assert not any(confirmed(spark, texts))


def test_empty_table(spark):
    assert confirmed(spark, []) == []
