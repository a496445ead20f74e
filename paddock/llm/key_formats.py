"""Detect private keys and signed tokens by validating their structure."""

import base64
import json
import re

INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
MAX_DER_DEPTH = 16

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, RFC 8037).
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    try:
        unpadded = text.rstrip("=")
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def decode(text: str) -> bytes:
    """Decode `text` as hex, falling back to base64."""
    digits = text.removeprefix("0x")
    is_hex = len(digits) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", digits)
    return bytes.fromhex(digits) if is_hex else decode_base64(text)


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER elements into (tag, content) pairs. They must span `data` exactly at every nesting level."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length > 0x7F:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        if offset + length > len(data) or depth > MAX_DER_DEPTH:
            raise ValueError(
                "an element is longer than its parent, or nested too deeply"
            )
        content = data[offset : offset + length]
        offset = offset + length
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & CONSTRUCTED
                    else content
                ),
            )
        )
    return elements


def _is_der_private_key(data: bytes) -> bool:
    """Check for an RSA, DSA, EC or (optionally encrypted) PKCS #8 private key. Reject public keys and certificates."""
    try:
        [(tag, fields)] = _parse_der_elements(data)
    except ValueError:
        return False
    if tag != SEQUENCE or len(fields) < 2:
        return False
    tags, contents = zip(*fields)

    def is_algorithm_identifier(content: list) -> bool:
        return bool(content) and content[0][0] == OBJECT_ID

    if tags == (SEQUENCE, OCTET_STRING):
        # A message digest has the same structure as an encrypted key, but no cipher parameters.
        return [tag for tag, _ in contents[0]] == [OBJECT_ID, SEQUENCE]
    if tags[0] != INTEGER or contents[0] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == (SEQUENCE, OCTET_STRING):
        return is_algorithm_identifier(contents[1])
    if tags[1] == OCTET_STRING:
        return contents[0] == b"\1" and len(contents[1]) >= 20
    return tags == (INTEGER,) * 6 or tags[:9] == (INTEGER,) * 9


def _is_openssh_private_key(data: bytes) -> bool:
    """Check that `data` consists of a cipher, KDF, KDF options, key count of 1, and public and private sections."""
    if not data.startswith(OPENSSH_MAGIC):
        return False

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    # AEAD ciphers append a 16-byte authentication tag.
    return data[offset : offset + 4] == b"\0\0\0\1" and len(data) - skip_strings(
        offset + 4, 2
    ) in (0, 16)


def is_private_key(data: bytes) -> bool:
    return _is_der_private_key(data) or _is_openssh_private_key(data)


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check for a JSON header with a known algorithm, a non-empty payload and a signature of matching length."""
    try:
        valid_lengths = SIGNATURE_BYTES[json.loads(decode_base64(header))["alg"]]
    except (ValueError, TypeError, KeyError, RecursionError):
        return False
    return (
        bool(decode_base64(payload)) and len(decode_base64(signature)) in valid_lengths
    )
