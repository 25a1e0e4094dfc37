"""Find credentials in texts; a random forest tells them from harmless look-alikes.

Whatever is assigned to the name of a credential is a candidate, and so is every
long word with a digit, of capitals only or of mixed case. The forest
sees its length, the transitions between its characters, how much of it common
words cover, whether it sits in a path or address, and the words before it. It
is trained by Spark from labelled findings and applied inside the scan, so the
texts are read once and never shuffled.
"""

from __future__ import annotations

import random
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import Words, slices

SHORTEST = 12
MARK = "[SECRET]"
# Words that often name a credential, and words that often name a harmless code.
SECRET_NAMES = ["password", "passwd", "pwd", "secret", "token", "key", "apikey", "auth", "bearer", "credential", "private", "access"]
OTHER_NAMES = ["commit", "sha", "sha1", "sha256", "md5", "checksum", "hash", "digest", "uuid", "id", "card", "order", "invoice",
               "phone", "isbn", "version", "build", "revision", "etag", "serial", "trace", "ref"]
COMMON = re.compile("|".join(["example", "sample", "changeme", "your", "here", "test", "dummy", "placeholder", "mail", "user", "name",
                              "report", "final", "image", "photo", "data", "file", "index", "page", "config", "service", "version",
                              "release", "build", "system", "server", "local", "host", "draft", "table", "model", "http", "www"]))
_VALUE = re.compile(r"[A-Za-z0-9+/_.~-]{%d,}={0,2}" % SHORTEST)
_NAMED = re.compile(r"""[A-Za-z_][A-Za-z0-9_-]*["']?[:=]["']?""")
# A credential's name, a sign and the value, up to its quote or white space.
_ASSIGNED = re.compile(r"""(?i:%s)[A-Za-z0-9_-]*["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:(?i:bearer|basic)[ \t]+)?(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""" % "|".join(SECRET_NAMES))
_ASSIGNS = r"""(?i)(?:%s)[A-Za-z0-9_-]*["']?[ \t]*[:=]""" % "|".join(SECRET_NAMES)  # finds the texts worth a closer look
_NAME_PART = re.compile(r"[a-z]+[0-9]*")
FINDING = "begin int, length int, features array<double>"


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def features(before: str, value: str, after: str) -> list[float]:
    """What the forest sees of one candidate between the text before and after it."""
    kinds = [_kind(c) for c in value]
    n = len(value)
    steps = [a != b for a, b in zip(kinds, kinds[1:])]
    counts = np.array([value.count(c) for c in set(value)]) / n
    low = value.lower()
    letters = re.sub("[^a-z]", "", low)
    vowels = sum(c in "aeiou" for c in letters)
    covered = sum(len(m) for m in COMMON.findall(low)) / n
    near = _NAME_PART.findall(before[-40:].lower())[-3:]
    named = bool(re.search(r"""[:=]\s*["']?$""", before[-4:]))
    return [float(n), sum(steps) / max(1, n - 1), float(-(counts * np.log2(counts)).sum()),
            *[kinds.count(k) / n for k in range(4)], vowels / max(1, len(letters)), covered,
            float(not re.search("[^0-9a-f]", low)), float(bool(re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", low))),
            float(low.startswith(("akia", "ghp_", "xoxb-", "sk_live_", "glpat-"))),
            float(before[-1:] in ("/", "@", ".", "\\") or after[:1] in ("/", "@", "\\") or "://" in before[-12:] or value.count("/") > 1),
            float(value.count(".")), float(named), float(any(w in SECRET_NAMES for w in near)), float(any(w in OTHER_NAMES for w in near))]


def candidates(texts: pa.Array) -> tuple[list[int], list[int], list[int], list[list[float]]]:
    """Text number, first character, length and features of every candidate."""
    w = Words(texts)
    upper = np.concatenate([[0], np.cumsum((w.data >= 65) & (w.data <= 90))])
    digit = np.concatenate([[0], np.cumsum((w.data >= 48) & (w.data <= 57))])
    enough = (w.end - w.begin >= SHORTEST) & ((digit[w.end] > digit[w.begin]) | (upper[w.end] - upper[w.begin] >= 2))
    rows: list[tuple[int, int, int, list[float]]] = []
    taken: dict[int, list[tuple[int, int]]] = {}
    for t in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _ASSIGNS), False).to_numpy(zero_copy_only=False)).tolist():
        text = texts[t].as_py()
        for m in _ASSIGNED.finditer(text):
            b, e = m.span(m.lastindex)
            taken.setdefault(t, []).append((b, e))
            rows.append((t, b, e - b, features(text[max(0, b - 60):b], text[b:e], text[e:e + 8])))
    for i in np.flatnonzero(enough):
        t = int(w.text_of[i])
        low, high = int(w.text_at[t]), int(w.text_at[t + 1])
        b, e = int(w.begin[i]), int(w.end[i])
        word = w.data[b:e].tobytes().decode("utf-8", "replace")
        name = _NAMED.match(word)
        for m in _VALUE.finditer(word, name.end() if name else 0):
            value = m.group()
            if not (any(c.isdigit() for c in value) or value.isupper() or sum(c.isupper() for c in value) > 1):
                continue
            # Characters, not bytes: continuation bytes don't count.
            begin = int(np.count_nonzero((w.data[low:b] & 0xC0) != 0x80)) + m.start()
            if any(x < begin + len(value) and begin < y for x, y in taken.get(t, [])):
                continue
            before = w.data[max(low, b - 60):b].tobytes().decode("utf-8", "ignore") + word[:m.start()]
            after = word[m.end():] + w.data[e:min(high, e + 8)].tobytes().decode("utf-8", "ignore")
            rows.append((t, begin, len(value), features(before, value, after)))
    rows.sort(key=lambda x: x[:2])
    return [x[0] for x in rows], [x[1] for x in rows], [x[2] for x in rows], [x[3] for x in rows]


def example_findings(n: int = 4000, seed: int = 11) -> list[tuple[str, str, str, int]]:
    """Made-up labelled findings (before, value, after, is_secret), to train on where no reviewed ones exist."""
    rng = random.Random(seed)
    pick = lambda chars, k: "".join(rng.choice(chars) for _ in range(k))
    hexa, upper, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = ["thing", "market", "garden", "window", "system", "report", "river", "final", "photo", "update", "summer", "table"]
    people = ["hunter", "dragon", "monkey", "Purple", "Secure", "tiger", "Falcon", "horse", "battery", "staple"]
    filler = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(1, 5)))
    name = lambda: rng.choice(["", "my_", "db_", "api_", "client-"]) + rng.choice(["password", "token", "secret", "key", "passwd", "auth_token"])
    sign = lambda: rng.choice(["=", " = ", ": ", ":", ' = "', "='", '": "'])
    secret = [
        lambda: (f"{filler()} {name()}{sign()}", pick(hexa, rng.choice([16, 18, 20, 24, 32, 40, 64])), '" '),
        lambda: (f"{filler()} {name()}{sign()}", pick(mixed, rng.randint(14, 48)), " "),
        lambda: (f"{filler()} ", "AKIA" + pick(upper, 16), " " + filler()),
        lambda: (f"{filler()} ", rng.choice(["ghp_", "xoxb-", "sk_live_", "glpat-"]) + pick(mixed, rng.randint(20, 36)), " "),
        lambda: ("Authorization: Bearer ", pick(mixed, rng.randint(24, 60)), "\n"),
        lambda: (f"{filler()} {name()}{sign()}", rng.choice(people) + pick("0123456789", rng.randint(2, 4)) + rng.choice(["", "!", "#"]), " "),
        lambda: (f"{filler()} {name()}{sign()}", pick(mixed + "!#$%&*@?!#$%&*@?", rng.randint(8, 28)), " "),
        lambda: (f"{filler()} {name()}{sign()}", pick(mixed[:52], rng.randint(12, 40)), " "),
        lambda: (f'{filler()} {name()} = "', rng.choice("- ").join(rng.choice(people + words) for _ in range(rng.randint(4, 6))), '" '),
    ]
    other = [
        lambda: (f"{filler()} {rng.choice(OTHER_NAMES)}{rng.choice([' ', ': ', '='])}", pick(hexa, rng.choice([12, 32, 40, 64])), " "),
        lambda: (f"{filler()} ", str(uuid.UUID(int=rng.getrandbits(128))), " "),
        lambda: (f"{filler()} ", pick("0123456789", rng.randint(12, 19)), " " + filler()),
        lambda: (f"{filler()} ", rng.choice(words) + pick("0123456789", 2), "@mail.example.com"),
        lambda: (f"{rng.choice(words)}.{pick('0123456789', 2)}@", f"mail{rng.randint(1, 9)}.example.com", " "),
        lambda: (f"{filler()} ", f"{rng.choice(words)}.{pick('0123456789', 2)}", "@mail.example.com"),
        lambda: ("see https://www.example.com/", f"{rng.choice(words)}/{rng.choice(words)}/{rng.randint(1, 99999)}", " "),
        lambda: (f"{filler()} ", f"{rng.choice(words)}_{rng.choice(words)}_{rng.randint(1, 2050)}" + rng.choice(["", ".jpg", ".pdf"]), " "),
        lambda: (f"{name()}{sign()}", rng.choice(["your-token-here-1", "changeme12345", "example_password_1", "test-secret-0000"]), " "),
        lambda: (f"{filler()} ", "".join(rng.choice(words) for _ in range(rng.randint(3, 5))).upper(), "!! "),
        lambda: (f"{filler()} {name()}{sign()}", rng.choice([*words, "a", "the", "is", "none", "None", "null", "true", "required", "string", "str,"]), " " + filler()),
        lambda: (f"{filler()} {name()}{sign()}", rng.choice(["${TOKEN}", "<token>", "changeme", "your-password", "********", "os.environ[", "getpass()", "1", "20"]), " "),
        lambda: (f"{filler()} ", "".join(rng.choice(words).title() for _ in range(rng.randint(2, 5))), " " + filler()),
        lambda: (f"{filler()} ", "-".join(pick("0123456789", 4) for _ in range(4)), " "),
        lambda: (f"{filler()} ", f"20{pick('0123', 2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}T{rng.randint(10, 23)}", ":15:00 "),
    ]
    rows = []
    for i in range(n):
        rows.append((*rng.choice(secret if i % 2 else other)(), i % 2))
    return rows


class Forest:
    """A trained forest as arrays: feature and threshold of each inner node, its children, and the leaves' votes."""

    def __init__(self, trees: list) -> None:
        self.trees = []
        for tree in trees:
            nodes: list[list[float]] = []
            self._add(tree._call_java("rootNode"), nodes)
            self.trees.append(np.array(nodes))

    def _add(self, node, nodes: list[list[float]]) -> int:
        i = len(nodes)
        nodes.append([-1, 0, 0, 0, 0])
        if node.getClass().getSimpleName() == "LeafNode":
            nodes[i][4] = node.prediction()
        else:
            left, right = self._add(node.leftChild(), nodes), self._add(node.rightChild(), nodes)
            nodes[i] = [node.split().featureIndex(), node.split().threshold(), left, right, 0]
        return i

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Share of the trees that call each row a secret."""
        total = np.zeros(len(x))
        for t in self.trees:
            at = np.zeros(len(x), int)
            while (inner := t[at, 0] >= 0).any():
                f = np.maximum(t[at, 0], 0).astype(int)
                step = np.where(x[np.arange(len(x)), f] <= t[at, 1], t[at, 2], t[at, 3]).astype(int)
                at = np.where(inner, step, at)
            total += t[at, 4]
        return total / max(1, len(self.trees))


def learn_secrets(spark: SparkSession, findings: list[tuple[str, str, str, int]] | None = None, trees: int = 20,
                  depth: int = 8, seed: int = 5) -> Forest:
    """Train on labelled findings (text before, value, text after, is_secret), by default on made-up ones."""
    rows = [(features(b, v, a), float(y)) for b, v, a, y in (example_findings() if findings is None else findings)]
    data = spark.createDataFrame(rows, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label")
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(data.repartition(4, "features"))
    return Forest(model.trees)


def scan_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """One row per candidate: doc_id, begin and length (characters), score, is_secret (score at least 0.5).

    Null and empty texts have no candidates; repeated rows are scanned each.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, begin, length, x = candidates(part.column("text"))
            if text:
                p = forest.predict(np.array(x))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array(begin, pa.int32()), pa.array(length, pa.int32()), pa.array(p), pa.array(p >= 0.5)],
                    ["doc_id", "begin", "length", "score", "is_secret"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, begin int, length int, score double, is_secret boolean")


def redact_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all else stays as it is."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, begin, length, x = candidates(part.column("text"))
            column = part.column("text")
            if text:
                new = column.to_pylist()
                for i in np.flatnonzero(forest.predict(np.array(x)) >= 0.5)[::-1]:  # from the end, so that places stay right
                    t = text[i]
                    new[t] = new[t][:begin[i]] + MARK + new[t][begin[i] + length[i]:]
                column = pa.array(new, column.type)
            yield part.set_column(part.schema.get_field_index("text"), part.schema.field("text"), column)

    return docs.mapInArrow(redact, docs.schema)
