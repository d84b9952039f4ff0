"""Detect private keys and signed tokens by parsing their structure."""

from __future__ import annotations

import base64
import json
import re

# ASN.1 tags, and the encoded OID prefixes for PKCS #5 and #12 password-based encryption.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PEM_CIPHER = re.compile(r"DEK-Info: [A-Z0-9-]+-CBC,((?:[0-9A-Fa-f]{16}){1,2})\b")
_MIN_CIPHERTEXT_BYTES = 48
# OpenPGP secret key packet header bytes, packet versions and public-key algorithm IDs.
_OPENPGP_SECRET_KEY = (b"\x94", b"\x95", b"\x96", b"\xc5")
_OPENPGP_VERSIONS = (4, 5, 6)
_OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# Valid signature lengths in bytes for each JSON Web Signature (JWS) algorithm.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, tolerating missing padding and literal or escaped line breaks."""
    compact = re.sub(r"\\[rn]|[\s=]", "", text)
    return base64.urlsafe_b64decode(compact + "=" * (-len(compact) % 4))


def detect_key_format(data: bytes) -> str | None:
    """Return the key format if all of ``data`` is a private key. Malformed data may raise ``ValueError``.

    Public keys and certificates also parse, but return ``None`` because they are not secrets.
    """
    if data.startswith(_OPENSSH_MAGIC):
        return (
            "openssh_key"
            if _is_openssh_key(data.removeprefix(_OPENSSH_MAGIC))
            else None
        )
    if data.startswith(_OPENPGP_SECRET_KEY):
        return "openpgp_key" if _is_openpgp_key(data) else None
    if data[:1] != bytes([_SEQUENCE]):
        return None
    [(_, body)] = _parse_der_elements(data)
    tags, contents = zip(*_parse_der_elements(body))
    has_version = tags[0] == _INTEGER and contents[0] in (b"\0", b"\1")
    if has_version and tags == (_INTEGER,) * 9:
        _, modulus, _, _, p, q, *_ = map(int.from_bytes, contents)
        return "rsa_key" if modulus == p * q else None
    if has_version and tags == (_INTEGER,) * 6:
        _, p, q, *_ = map(int.from_bytes, contents)
        return "dsa_key" if q and p % q == 1 else None
    if has_version and tags[:2] == (_INTEGER, _OCTETS):
        return "ec_key" if 20 <= len(contents[1]) <= 72 else None
    if has_version and tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS):
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(contents[1])
            and len(_parse_der_elements(contents[2])) == 1
            else None
        )
    if tags == (_SEQUENCE, _OCTETS):
        return (
            "encrypted_key"
            if _parse_algorithm_oid(contents[0]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    return None


def is_encrypted_pem(pem_block: str, data: bytes) -> bool:
    """Check that ``pem_block`` has a cipher header and ``data`` is long enough and a multiple of the IV size."""
    cipher_match = _PEM_CIPHER.search(pem_block)
    return (
        bool(cipher_match)
        and len(data) >= _MIN_CIPHERTEXT_BYTES
        and len(data) % (len(cipher_match[1]) // 2) == 0
    )


def token_format(token: str) -> str | None:
    """Return ``jwt`` if the header and claims are JSON objects and the signature length matches ``alg``."""
    header, claims, signature = map(from_base64, token.split("."))
    match json.loads(header), json.loads(claims):
        case {"alg": str(algorithm)}, dict() if len(signature) in _SIGNATURE_BYTES.get(
            algorithm, ()
        ):
            return "jwt"
    return None


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER elements into ``(tag, contents)`` pairs. The elements must consume all of ``data``."""
    elements, position = [], 0
    while position < len(data):
        tag, length = data[position : position + 2]
        position += 2
        if length > 0x7F:
            length_octets = length & 0x7F
            length = int.from_bytes(data[position : position + length_octets])
            position = position + length_octets
        if position + length > len(data):
            raise ValueError("An element is longer than what holds it")
        elements.append((tag, data[position : position + length]))
        position += length
    return elements


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    (tag, oid), *_ = _parse_der_elements(identifier)
    return oid if tag == _OID else b""


def _is_openpgp_key(data: bytes) -> bool:
    key_packet, *other_packets = _parse_openpgp_packets(data)
    version, algorithm = key_packet[:1] + key_packet[5:6]
    return (
        version in _OPENPGP_VERSIONS
        and algorithm in _OPENPGP_ALGORITHMS
        and bool(other_packets)
    )


def _parse_openpgp_packets(data: bytes) -> list[bytes]:
    """Return the bodies of old- or new-format OpenPGP packets. The packets must consume all of ``data``."""
    packets, position = [], 0
    while position < len(data):
        tag_octet, first_octet, *rest = data[position : position + 6]
        if tag_octet < 0xC0:
            length_octets = 1 << (tag_octet & 3)
            length = int.from_bytes([first_octet, *rest][:length_octets])
        elif first_octet < 192:
            length_octets, length = 1, first_octet
        elif first_octet < 224:
            length_octets = 2
            length = int.from_bytes([first_octet - 192, *rest[:1]]) + 192
        else:
            length_octets, length = 5, int.from_bytes(rest)
        position += 1 + length_octets + length
        if tag_octet < 0x80 or position > len(data):
            raise ValueError("A packet has no header or is longer than what holds it")
        packets.append(data[position - length : position])
    return packets


def _is_openssh_key(data: bytes) -> bool:
    cipher, data = _read_ssh_string(data)
    _kdf_name, data = _read_ssh_string(data)
    _kdf_options, data = _read_ssh_string(data)
    key_count = int.from_bytes(data[:4])
    data = data[4:]
    public_key, data = _read_ssh_string(data)
    private_section, data = _read_ssh_string(data)
    # An unencrypted private section starts with two identical check integers.
    is_intact = cipher != b"none" or private_section[:4] == private_section[4:8]
    return (
        key_count == 1
        and bool(_read_ssh_string(public_key)[0] and private_section)
        and is_intact
    )


def _read_ssh_string(data: bytes) -> tuple[bytes, bytes]:
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("A string is longer than what holds it")
    return data[4:end], data[end:]
