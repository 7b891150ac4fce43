"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value is validated for its PII kind, then mapped to a valid value of the same format by a
permutation under a secret key. Texts stay readable, equal values get equal pseudonyms across
documents without a lookup table or shuffle, and the key holder can reverse the mapping. Formats
with a small domain, such as dates, are hidden from casual readers but not from a determined analyst.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import date, datetime, timedelta
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    count,
    inline,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from skygauge.llm.feistel import Cipher
from skygauge.llm.frames import select_id_and_text, map_batches

_ALPHANUMERIC = (digits, ascii_lowercase, ascii_uppercase)
_HEXADECIMAL = (digits, "abcdef", "ABCDEF")
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DATE_FORMATS = (
    "%Y-%m-%d",
    "%d.%m.%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%B %d, %Y",
    "%d %B %Y",
)
_SSN_PATTERN = r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
_SECRET_PREFIX_PATTERN = (
    r"(?:AKIA|ASIA|gh[pousr]_"
    r"""|(?i:\w{0,24}(?:password|passwd|secret|token|api[_-]?key))["']? ?[=:] ?["']?)"""
)
_MIN_DIGITLESS_SECRET_LENGTH = 16
_FINDING_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "value": pa.string()}
)


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII and return ``doc_id``, the new ``text``, ``n_replaced`` and ``findings`` per row.

    Each finding holds the ``kind``, the pseudonym (``value``) and its ``start`` in the new text. The
    kinds are email, secret, iban, card, ssn, date, phone, ipv4 and ipv6. Values that fail validation
    and all other text are left unchanged. Only ASCII letters and digits are permuted, and dates get
    zero-padded days and months. Nulls are preserved, and invalid UTF-8 bytes become U+FFFD.
    """
    return _rewrite_documents(documents, Cipher(key))


def restore(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise`. Ambiguous slash-separated dates are parsed month first."""
    return _rewrite_documents(documents, Cipher(key, inverse=True))


def derive_corpus_key(documents: DataFrame) -> bytes:
    """Derive a fallback key from the corpus. Computing it requires all the original texts.

    The key is stable across reruns, but changing any text changes all pseudonyms.
    """
    hash_sums = (
        F.sum(xxhash64(lit(seed), "text").cast("decimal(38)")) for seed in range(4)
    )
    return documents.agg(concat_ws(",", count("*"), *hash_sums)).first()[0].encode()


def count_shared_pseudonyms(pseudonymised: DataFrame) -> DataFrame:
    """Count documents per ``kind`` and ``value`` for pseudonyms found in more than one document."""
    values = transform("findings", lambda finding: finding.dropFields("start"))
    occurrences = pseudonymised.select(inline(array_distinct(values)))
    counts = occurrences.groupBy("kind", "value").agg(count("*").alias("n_documents"))
    return counts.filter("n_documents > 1")


def _rewrite_documents(documents: DataFrame, cipher: Cipher) -> DataFrame:
    def rewrite_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        prefilter_mask = pc.match_substring_regex(
            batch["text"], _PREFILTER_REGEX.pattern
        ).to_pylist()
        rewritten = (
            rewrite_text(text, cipher) if may_contain_pii else (text, [])
            for text, may_contain_pii in zip(batch["text"].to_pylist(), prefilter_mask)
        )
        texts, findings = zip(*rewritten)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_replaced": [len(doc_findings) for doc_findings in findings],
                "findings": pa.array(findings, pa.list_(_FINDING_TYPE)),
            }
        )

    schema = "doc_id long, text string, n_replaced long, "
    schema += "findings array<struct<kind: string, start: long, value: string>>"
    rows = select_id_and_text(documents).withColumn("text", make_valid_utf8("text"))
    return map_batches(rows, rewrite_batch, schema)


def rewrite_text(text: str, cipher: Cipher) -> tuple[str, list[tuple[str, int, str]]]:
    """Return the text with its PII permuted, and the kind, start and new value of each replacement."""
    parts = []
    findings = []
    last_end = 0
    length_delta = 0
    for match in _find_pii_candidates(text):
        value = _PII_RULES[match.lastgroup][1](match[0], cipher)
        if value is not None:
            parts += [text[last_end : match.start()], value]
            findings.append((match.lastgroup, match.start() + length_delta, value))
            last_end = match.end()
            length_delta = length_delta + len(value) - len(match[0])
    return "".join([*parts, text[last_end:]]), findings


def _find_pii_candidates(text: str) -> Iterator[re.Match[str]]:
    """Yield PII pattern matches, scanning only the lines that match the prefilter."""
    end = 0
    while prefilter_match := _PREFILTER_REGEX.search(text, end):
        start = text.rfind("\n", 0, prefilter_match.start()) + 1
        end = text.find("\n", prefilter_match.start()) + 1 or len(text)
        yield from _PII_REGEX.finditer(text, start, end)


def _permute_email(value: str, cipher: Cipher) -> str:
    """Permute the mailbox and host separately, so addresses that share a host still do."""
    mailbox, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    mailbox = cipher.string(mailbox, _ALPHANUMERIC, "mailbox")
    return f"{mailbox}@{cipher.string(host, _ALPHANUMERIC, 'host')}.{tld}"


def _permute_secret(value: str, cipher: Cipher) -> str | None:
    def is_hexadecimal(text: str) -> bool:
        return not re.search("[g-zG-Z]", text)

    prefix = re.match(_SECRET_PREFIX_PATTERN, value)[0]
    secret = value.removeprefix(prefix)
    if len(secret) < _MIN_DIGITLESS_SECRET_LENGTH and not re.search("[0-9]", secret):
        return None
    if is_hexadecimal(secret):
        return prefix + cipher.string(secret, _HEXADECIMAL, "secret")
    return prefix + cipher.string(
        secret, _ALPHANUMERIC, "secret", lambda s: not is_hexadecimal(s)
    )


def _permute_iban(value: str, cipher: Cipher) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in f"{account}{value[:2]}00" if char != " "
        )
        return f"{98 - int(number) % 97:02}"

    if compute_check_digits(value[4:]) != value[2:4]:
        return None
    account = cipher.string(value[4:], _ALPHANUMERIC, f"iban {value[:2]}")
    return value[:2] + compute_check_digits(account) + account


def _permute_card(value: str, cipher: Cipher) -> str | None:
    """Permute a card number, keeping its first (network) digit and recomputing the Luhn check digit."""

    def compute_check_digit(payload: str) -> str:
        reversed_digits = [int(char) for char in reversed(payload) if char in digits]
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2])
        return str(-(doubled_sum + sum(reversed_digits[1::2])) % 10)

    if compute_check_digit(value[:-1]) != value[-1]:
        return None
    payload = value[0] + cipher.string(value[1:-1], [digits], f"card {value[0]}")
    return payload + compute_check_digit(payload)


def _permute_ssn(value: str, cipher: Cipher) -> str:
    return cipher.string(value, [digits], "ssn", re.compile(_SSN_PATTERN).fullmatch)


def _permute_date(value: str, cipher: Cipher) -> str | None:
    for date_format in _DATE_FORMATS:
        with suppress(ValueError):
            day = datetime.strptime(value, date_format).date()
            if _FIRST_DAY <= day <= _LAST_DAY:
                n_days = (_LAST_DAY - _FIRST_DAY).days + 1
                permuted = cipher.number((day - _FIRST_DAY).days, n_days, "date")
                return (_FIRST_DAY + timedelta(permuted)).strftime(date_format)
    return None


def _permute_phone(value: str, cipher: Cipher) -> str:
    """Permute a phone number, keeping up to the first two digits of its country code."""
    country_code = re.match(r"\+[17]|\+[0-9]{2}|", value)[0]
    return country_code + cipher.string(
        value.removeprefix(country_code), [digits], "phone"
    )


def _permute_ipv4(value: str, cipher: Cipher) -> str | None:
    with suppress(ValueError):
        permuted = cipher.number(int(ipaddress.IPv4Address(value)), 1 << 32, "ipv4")
        return str(ipaddress.IPv4Address(permuted))
    return None


def _permute_ipv6(value: str, cipher: Cipher) -> str | None:
    with suppress(ValueError):
        ipaddress.IPv6Address(value)
        return cipher.string(value, _HEXADECIMAL, "ipv6")
    return None


# Maps each PII kind to its regex and the function that validates and permutes a match.
_PII_RULES: dict[str, tuple[str, Callable[[str, Cipher], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "secret": (_SECRET_PREFIX_PATTERN + r"[A-Za-z0-9_+/-]{8,1024}+", _permute_secret),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _permute_iban,
    ),
    "card": (
        r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})",
        _permute_card,
    ),
    "ssn": (_SSN_PATTERN, _permute_ssn),
    "date": (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
        r"|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
        r"|(?:[A-Z][a-z]{2,8} [0-9]{1,2},|[0-9]{1,2} [A-Z][a-z]{2,8}) [0-9]{4}",
        _permute_date,
    ),
    "phone": (
        r"\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        r"|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[2-9](?:\)?[ -]?\(?[0-9]){7,14}",
        _permute_phone,
    ),
    "ipv4": (r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}", _permute_ipv4),
    "ipv6": (r"[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}", _permute_ipv6),
}
_PREFILTER_REGEX = re.compile("[0-9@=:_]|A[KS]IA")
_PII_ALTERNATIVES = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_RULES.items()
)
# A match must not be part of a longer word or decimal number, but a date may be followed by a time.
_PII_REGEX = re.compile(
    rf"(?<![A-Za-z0-9_])(?<![0-9]\.)(?:{_PII_ALTERNATIVES})(?:(?=T[0-9])|(?![A-Za-z0-9_]|\.[0-9]))"
)
