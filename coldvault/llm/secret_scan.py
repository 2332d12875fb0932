"""Secrets in texts, with false positives removed by a random forest.

Patterns propose candidates: well-known key formats, values assigned to names
like ``password`` or ``token``, and long strings of mixed characters.  Most
long strings are harmless (checksums, identifiers, paths, placeholders), so a
forest trained on labelled findings judges each candidate by its length, how
often its characters change class, how much of it is dictionary words, whether
it is part of a path, and the words beside it.
"""

from __future__ import annotations

import base64
import random
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.llm.tables import read_table, small_batches, staged

# Key formats that vendors document, by kind.
FORMATS = {
    "aws-key": r"(?:AKIA|ASIA)[0-9A-Z]{16}",
    "github-token": r"gh[opsur]_[A-Za-z0-9]{36,}",
    "google-key": r"AIza[0-9A-Za-z_-]{35}",
    "slack-token": r"xox[abprs]-[0-9A-Za-z-]{10,}",
    "stripe-key": r"[rs]k_(?:live|test)_[0-9A-Za-z]{16,}",
    "web-token": r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
    "private-key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
}
_NAMES = r"(?i:password|passwd|pwd|passphrase|secret|token|api[_-]?key|access[_-]?key|auth[_-]?key|private[_-]?key|credentials?)"
# A name may end a longer one, as in dbPassword, and settings may be aligned with any run of blanks.
_ASSIGNED = re.compile(rf"{_NAMES}[\"']?\s*+[:=]\s*+[\"']?(?P<value>[^\s\"',;]{{6,}})")
# Other candidates begin where a word does, which spares the patterns most positions.
_UNNAMED = re.compile(
    r"(?<![A-Za-z0-9])(?:"
    + "|".join(f"(?P<k{i}>{p})" for i, p in enumerate(FORMATS.values()))
    + r"|(?<![A-Za-z0-9+/_=-])(?P<long>(?=[A-Za-z+/_=-]{0,40}[0-9])[A-Za-z0-9+/_=-]{20,})"
    + ")"
)
KINDS = tuple(FORMATS)
# Any of these is in every name of _NAMES, or in a private key's first line.
_NAME_PARTS = ("passw", "pwd", "passphrase", "secret", "token", "apikey", "api_key", "api-key", "accesskey", "access_key", "access-key",
               "authkey", "auth_key", "auth-key", "privatekey", "private_key", "private-key", "private key", "credential")
_MIXED = re.compile(r"[0-9]|AKIA|ASIA|gh[opsur]_|AIza|xox|k_live|k_test|eyJ")

# Words that make a long string likely harmless, or likely secret, when beside it.
HARMLESS = frozenset(
    "checksum commit digest etag fingerprint guid hash id image integrity md5 revision sha sha1 sha256 sha512 uuid version".split())
TELLING = frozenset("auth authorization bearer credential credentials key keys password private secret token".split())
# Common words and syllables of placeholders and readable names.
DICTIONARY = tuple(
    "account admin assets branch change changeme client config content data default demo document example file folder "
    "image index insert master module name none null page package password placeholder production public release "
    "replace report sample script secret server service static string system table template test token true update "
    "user value version your here".split())
_WORD = re.compile(r"[A-Za-z0-9]+")
_CLASSES = str.maketrans({**dict.fromkeys(string.ascii_lowercase, "a"), **dict.fromkeys(string.ascii_uppercase, "A"), **dict.fromkeys(string.digits, "0")})

FEATURES = (
    "known_format", "assigned", "length", "transitions", "distinct", "digits", "dictionary", "path", "identifier",
    "harmless_near", "telling_near",
)
THRESHOLD = 0.5


def _worth_a_look(text: str) -> bool:
    """Whether a text can hold a candidate at all: it names secrets, or has a long word with digits or a known beginning."""
    lowered = text.lower()
    if any(name in lowered for name in _NAME_PARTS):
        return True
    return any(_MIXED.search(word) for word in text.split() if len(word) >= 15)


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every candidate in a text."""
    if not _worth_a_look(text):
        return
    at, named, other = 0, _ASSIGNED.search(text), _UNNAMED.search(text)
    while named or other:
        # The first match counts, but a long string ends where an assignment within it begins.
        if named and (
            not other or named.start() <= other.start()
            or other.lastgroup == "long" and named.start("value") < other.end()
        ):
            if other and (head := _UNNAMED.fullmatch(text, other.start(), max(other.start(), named.start()))):
                yield "mixed", *head.span()
            yield "assigned", *named.span("value")
            at = named.end()
        else:
            yield "mixed" if other.lastgroup == "long" else KINDS[int(other.lastgroup[1:])], *other.span()
            at = other.end()
        if named and named.start() < at:
            named = _ASSIGNED.search(text, at)
        if other and other.start() < at:
            other = _UNNAMED.search(text, at)


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """What the forest judges a candidate by, in the order of ``FEATURES``."""
    value = text[start:end]
    classes = value.translate(_CLASSES)
    lower, covered = value.lower(), 0
    for word in DICTIONARY:
        covered += len(word) * lower.count(word)
    before, after = text[max(0, start - 60) : start], text[end : end + 30]
    near = {w.lower() for w in _WORD.findall(before)[-4:] + _WORD.findall(after)[:2]}
    return [
        float(kind in FORMATS), float(kind == "assigned"), float(min(len(value), 200)),
        sum(a != b for a, b in zip(classes, classes[1:])) / max(len(value) - 1, 1),
        len(set(value)) / min(len(value), 62), classes.count("0") / len(value), min(covered / len(value), 1.0),
        float(value.count("/") >= 2 or before.endswith(("/", "\\", "@", "://"))),
        float(bool(re.fullmatch(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", value))),
        float(bool(near & HARMLESS)), float(bool(near & TELLING)),
    ]


def example_findings(n: int = 3000, seed: int = 11) -> pd.DataFrame:
    """Labelled findings made up by rule: ``text``, ``start``, ``end``, ``is_secret``.

    A starting set for corpora whose findings nobody has reviewed: random
    values in the places secrets stand in, and the look-alikes that scans
    report most.
    """
    rng = random.Random(seed)

    def some(alphabet: str, low: int, high: int | None = None) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(low, high or low)))

    hexes, mixed = "0123456789abcdef", string.ascii_letters + string.digits
    words = ["the", "see", "with", "from", "about", "value", "for", "set", "file", "new", "use", "this"]

    def secret() -> tuple[str, str]:
        value = rng.choice([some(hexes, 16, 64), some(mixed, 12, 48), some(mixed + "+/_-", 20, 64), some(mixed + "!#%&", 8, 20)])
        name = rng.choice(["password", "secret", "token", "api_key", "access_key", "auth_key"])
        return rng.choice([
            (f"{name}=", value), (f'{name} = "', value), (f"{name}: ", value), (rng.choice(words) + " ", "AKIA" + some(string.ascii_uppercase + string.digits, 16)),
            (rng.choice(words) + " ", "ghp_" + some(mixed, 36)), (rng.choice(words) + " ", "AIza" + some(mixed, 35)),
            ("authorization bearer ", some(mixed, 32, 64)), ("secret key ", some(mixed + "+/", 40)),
        ])

    def harmless() -> tuple[str, str]:
        name = rng.choice(["password", "secret", "token", "api_key"])
        readable = rng.choice("-_/").join(rng.choices(DICTIONARY, k=rng.randint(3, 6)))
        return rng.choice([
            (rng.choice(["commit ", "sha256 ", "checksum: ", "md5 ", "revision "]), some(hexes, 32, 64)),
            (rng.choice(words) + " ", str(uuid.UUID(int=rng.getrandbits(128)))), ("id ", some(hexes, 24, 40)),
            (f"{name}=", rng.choice(["changeme", "your_password_here", "example", "xxxxxxxxxxxx", "********", "<password>", "${PASSWORD}", "None,null"])),
            ("http://example.com/", f"{readable}/{some(string.digits, 4)}/{readable}"), (rng.choice(words) + " ", f"{readable}_{some(string.digits, 1, 4)}"),
            ("image base64 ", base64.b64encode(readable.encode() * 3).decode()), (rng.choice(words) + " ", some(string.digits, 20, 30)),
        ])

    rows = []
    for _ in range(n):
        label = rng.random() < 0.5
        lead, value = secret() if label else harmless()
        before = " ".join(rng.choices(words, k=6)) + " " + lead
        rows.append((f"{before}{value} {' '.join(rng.choices(words, k=3))}", len(before), len(before) + len(value), int(label)))
    return pd.DataFrame(rows, columns=["text", "start", "end", "is_secret"])


@dataclass(frozen=True)
class Forest:
    """Trees as nested ``(feature, cut, left, right)``; a leaf is the share of secrets in it."""

    trees: tuple

    def probability(self, row: list[float]) -> float:
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


def _nested(node):
    if node.getClass().getSimpleName() == "InternalNode":
        return (node.split().featureIndex(), node.split().threshold(), _nested(node.leftChild()), _nested(node.rightChild()))
    stats = list(node.impurityStats().stats())
    return float(stats[1] / sum(stats))


def _kind_at(text: str, start: int, end: int) -> str:
    """The kind under which a labelled finding is proposed; findings no pattern proposes count as mixed strings."""
    return next((kind for kind, low, high in candidates(text) if low < end and start < high), "mixed")


def train(findings: DataFrame, trees: int = 30, depth: int = 6) -> Forest:
    """A forest from labelled findings: ``text``, ``start`` and ``end`` of the finding in it, ``is_secret`` 0 or 1."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [features(t, _kind_at(t, s, e), s, e) for t, s, e in zip(b["text"], b["start"], b["end"])]
            yield pd.DataFrame({"label": b["is_secret"].astype(float), "held": rows})

    usable = findings.where("text is not null and start < end and is_secret in (0, 1)")
    rows = usable.select("text", "start", "end", "is_secret").mapInPandas(measure, "label double, held array<double>")
    rows = staged(rows, "secret-findings").select("label", array_to_vector("held").alias("features"))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(rows)
    return Forest(tuple(_nested(t._call_java("rootNode")) for t in model.trees))


FINDING = "struct<kind: string, start: int, end: int, score: double>"


def find(text: str | None, forest: Forest) -> tuple[int, list[dict]]:
    """The number of candidates in a text and the findings that the forest keeps."""
    found, n = [], 0
    for kind, start, end in candidates(text or ""):
        n += 1
        score = forest.probability(features(text, kind, start, end))
        if score >= THRESHOLD:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return n, found


def scan(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id``, ``n_candidates``, ``n_secrets`` and ``findings`` (character positions) for every row of ``docs``.

    Null and empty texts have none; repeated rows are each scanned.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf(f"struct<n_candidates: int, n_secrets: int, findings: array<{FINDING}>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [find(t, forest) for t in texts.to_pylist()]
        return pa.array(
            [{"n_candidates": n, "n_secrets": len(f), "findings": f} for n, f in rows],
            pa.struct({"n_candidates": pa.int32(), "n_secrets": pa.int32(), "findings": pa.list_(_FINDING)}))

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


_FINDING = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()})


def starting_forest(spark: SparkSession) -> Forest:
    return train(spark.createDataFrame(example_findings()))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scan(read_table(spark, folder, "documents"), starting_forest(spark))


def redact(docs: DataFrame, forest: Forest, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, and ``n_chars``, if there, counted anew."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for i, text in enumerate(out):
            for finding in reversed(find(text, forest)[1]):
                text = text[: finding["start"]] + mask + text[finding["end"] :]
            out[i] = text
        return pa.array(out, pa.string())

    redacted = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted
