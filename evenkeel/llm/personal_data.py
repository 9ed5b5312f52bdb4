"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

Every kind has a pattern, a check and a base score. Words near a span that name its kind add to
the score, words that name something else take from it. Kinds with a checksum or a strict form
stand by themselves; a bare digit group needs its context.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
CONTEXT_CHARS = 40
THRESHOLD = 0.5


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def _is_account(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and mod_97(account)


def _is_social(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _is_secret(text: str) -> bool:
    """Long enough and mixed as only keys are, unlike the names and words that settings hold."""
    value = re.split("[:= ]", text)[-1].strip("\"'")
    return len(value) >= 16 and len(set(value)) >= 8 and any(map(str.isdigit, value)) and any(map(str.isalpha, value))


def _emails(text: str) -> Iterator[re.Match]:
    """The matches of EMAIL from left to right, tried only before an ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            yield found
            free = found.end()
        at = text.find("@", max(free, at + 1))


class Kind(NamedTuple):
    find: Callable[[str], Iterator[re.Match]]
    check: Callable[[str], bool]
    score: float
    nearby: re.Pattern


def _named(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})\b", re.IGNORECASE)


KINDS = {
    "email": Kind(_emails, lambda text: True, 0.9, _named("e-?mail|mail|contact")),
    "ip": Kind(
        # Tried once per run of digits, so that very long ones take no longer than others.
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer,
        lambda text: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split(".")),
        0.7,
        _named("ip|address|host|server"),
    ),
    "card": Kind(re.compile(r"[0-9]([\x20-]?[0-9])+").finditer, _is_card, 0.8, _named("card|visa|credit|payment")),
    "phone": Kind(
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").finditer,
        lambda text: 8 <= len(_digits(text)) <= 15,
        0.7,
        _named("phone|tel|call|mobile|fax"),
    ),
    "iban": Kind(
        re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])").finditer,
        _is_account,
        0.8,
        _named("iban|account|bank|konto|compte|cuenta"),
    ),
    "ssn": Kind(
        re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])").finditer,
        _is_social,
        0.3,
        _named("ssn|social security|tax id"),
    ),
    "secret": Kind(
        re.compile(
            r"(?<![A-Za-z0-9])(?:(?:token|password|secret|api[_-]?key|access[_-]?key) {0,2}[:=] {0,2}[\"']?[A-Za-z0-9+/_-]++|AKIA[0-9A-Z]{16}(?![A-Za-z0-9]))"
        ).finditer,
        _is_secret,
        0.7,
        _named("auth|login|credentials?|config"),
    ),
}
# Words that say that a number is no personal datum.
OTHERWISE = _named("version|release|isbn|order|invoice|example")


def personal_spans(text: str) -> Iterator[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all confirmed spans, by kind and start, in code points."""
    for name, kind in KINDS.items():
        for found in kind.find(text):
            if kind.check(found[0]):
                around = text[max(0, found.start() - CONTEXT_CHARS) : found.start()], text[found.end() : found.end() + CONTEXT_CHARS]
                near = any(map(kind.nearby.search, around))
                other = any(map(OTHERWISE.search, around))
                yield name, found.start(), found.end(), round(min(1.0, max(0.0, kind.score + 0.3 * near - 0.15 * other)), 2)


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` with its personal data in a new column ``personal``.

    ``personal`` is a list of (kind, start, end, score): code points, end exclusive, by kind, then
    start. Spans below ``threshold`` are left out; at the default that is only a digit group in the
    form of a social security number without a word for it nearby. Spans of different kinds may
    overlap. Reads the column ``text``; a null or empty text has none. Each repeated row is searched, and an
    empty table stays empty. A column named ``personal`` is replaced, all others are kept.
    """

    def each(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[dict(zip(names, s, strict=True)) for s in personal_spans(t.as_py() or "") if s[3] >= threshold] for t in texts], kind
        )

    names = ("kind", "start", "end", "score")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    spans = F.arrow_udf(each, "array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return docs.withColumn("personal", spans("text"))


def redact_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``[email]``.

    Overlapping spans are replaced as one, under the kind of the first. Null texts stay null.
    """

    def redact(text: str | None) -> str | None:
        parts, at = [], 0
        for kind, start, end, score in sorted(personal_spans(text or ""), key=lambda s: (s[1], -s[2])):
            if score >= threshold:
                if start >= at:
                    parts += [text[at:start], f"[{kind}]"]
                at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def each(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    return docs.withColumn("text", F.arrow_udf(each, "string")("text"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many spans of each kind it has, where, and a digest of the four main kinds."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    main = ("email", "ip", "card", "phone")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("personal", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in main],
        F.sha2(listed(of(*main)), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )
