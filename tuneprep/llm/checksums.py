"""Validate the checksums embedded in credential formats to rule out false positives in secret detection."""

from __future__ import annotations

import string
import zlib
from functools import reduce
from hashlib import sha256

# The alphabet of each encoding, ordered by digit value, and the Bech32 generator coefficients (BIP 173).
BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Check whether a ``prefix_body`` token ends in the six-character Base62 CRC-32 of the rest of its body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62_ALPHABET)


def is_base58check(key: str) -> bool:
    """Check whether the decoded ``key`` ends in the first four bytes of its payload's double SHA-256."""
    value = _decode_base_n(key, BASE58_ALPHABET)
    decoded = bytes(len(key) - len(key.lstrip(BASE58_ALPHABET[0]))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return sha256(sha256(decoded[:-4]).digest()).digest()[:4] == decoded[-4:]


def is_bech32(key: str) -> bool:
    """Check whether ``key``, including its human-readable prefix, has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    checksum = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32_ALPHABET.index, data),
    ]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1
