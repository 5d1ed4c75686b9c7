"""Pure-Python reference implementation of pseudonymization for the most common PII types."""

import hashlib
import hmac
import itertools
import re
import string

from tests.llm.brute_force import xxhash64

PII_RE = re.compile(
    r"""\b(?P<email>[\w.]+@[\w.]+\.com)\b | \b(?P<secret>[\da-f]{40})\b | \b(?P<card>\d{16})\b
      | \b(?P<ipv4>(?:\d+\.){3}\d+)\b | (?P<phone>\(\d{3}\)\ \d{3}-\d{4})\b""",
    re.IGNORECASE | re.VERBOSE,
)


def replace_pii(texts: list[str], key: str) -> list[str]:
    """Replace each entity with its first surrogate that collides with no real or assigned value."""
    entities = sorted(
        {_get_entity_key(match) for text in texts for match in PII_RE.finditer(text)}
    )
    reserved, surrogates = set(entities), {}
    for pii_type, value in entities:
        candidates = (
            _generate_surrogate(pii_type, value, key, attempt)
            for attempt in itertools.count()
        )
        surrogates[pii_type, value] = next(
            candidate
            for candidate in candidates
            if (pii_type, candidate) not in reserved
        )
        reserved.add((pii_type, surrogates[pii_type, value]))

    def format_surrogate(match: re.Match) -> str:
        surrogate = surrogates[_get_entity_key(match)]
        if match.lastgroup == "phone":
            return f"({surrogate[:3]}) {surrogate[3:6]}-{surrogate[6:]}"
        if match.lastgroup == "email":
            return "".join(
                char.upper() if original.isupper() else char
                for char, original in zip(surrogate, match[0])
            )
        return surrogate

    return [PII_RE.sub(format_surrogate, text) for text in texts]


def _get_entity_key(match: re.Match) -> tuple[str, str]:
    normalized = {"phone": re.sub(r"\D", "", match[0]), "email": match[0].lower()}
    return match.lastgroup, normalized.get(match.lastgroup, match[0])


def _generate_surrogate(pii_type: str, value: str, key: str, attempt: int) -> str:
    message = f"{pii_type} {value} {attempt}".encode()
    seed = hmac.digest(hashlib.sha256(key.encode()).digest(), message, "sha256")

    def choose_by_hash(choices, pos: int):
        return choices[xxhash64(seed, pos.to_bytes(4, "little")) % len(choices)]

    if pii_type == "ipv4":
        octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
        return ".".join(
            str(choose_by_hash(octet_ranges[len(octet)], pos))
            for pos, octet in enumerate(value.split("."))
        )
    letters = "abcdef" if pii_type == "secret" else string.ascii_lowercase
    alphabets = string.digits, letters, letters.upper()
    surrogate = "".join(
        choose_by_hash(
            next((alphabet for alphabet in alphabets if char in alphabet), char), pos
        )
        for pos, char in enumerate(value)
    )
    if pii_type == "card":
        candidates = (value[0] + surrogate[1:-1] + digit for digit in string.digits)
        return next(
            number
            for number in candidates
            if _luhn_checksum(number) == _luhn_checksum(value)
        )
    return surrogate[:-4] + ".com" if pii_type == "email" else surrogate


def _luhn_checksum(number: str) -> int:
    doubled = "".join(
        str(int(digit) << pos % 2) for pos, digit in enumerate(number[::-1])
    )
    return sum(map(int, doubled)) % 10
