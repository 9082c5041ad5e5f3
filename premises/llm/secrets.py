"""Credentials in text: fixed patterns, and formats learned by grammar inference.

Patterns find credentials that announce themselves. For those that do not, a
probabilistic automaton is inferred from known credentials of each kind
(Carrasco and Oncina's ALERGIA): their prefix tree is folded together wherever
two states' continuations differ by no more than chance allows. Every long
token is then scored by how much better an automaton explains it than a model
of ordinary words does.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
# A-Z count like a-z in the keyword; the long s and the Kelvin sign do not.
KEYWORD = "|".join("".join(f"[{c.upper()}{c}]" for c in w) for w in ("password", "passwd", "secret", "token", "api")) + "_?[Kk][Ee][Yy]"
ASSIGN = re.compile(rf"""({KEYWORD})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Any access key or long hex run lies within such a token.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
END = ""
# Credentials per kind an automaton is inferred from.
EXAMPLES = 300
# Share of ordinary words' character pairs that any pair may take.
ANY_PAIR = 0.01
# Marks counts of what follows a character among the rows of kinds and credentials.
AFTER = "after "
# Natural-log gain per character over ordinary words at which a token counts.
MIN_GAIN = 1.0
MASK = "[SECRET]"


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Pattern matches as start, end, kind; ordered by start, then kind as listed."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for token in TOKEN.finditer(text):
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            for m in pattern.finditer(token[0]):
                if m.end() - m.start() >= 20:
                    found.append((token.start() + m.start(), token.start() + m.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class Automaton:
    """A probabilistic automaton inferred from strings.

    ``counts[state]`` holds how often each symbol, or the end, followed;
    ``moves[state]`` where a symbol leads.
    """

    def __init__(self, strings: Iterable[str], alpha: float = 0.05):
        self.counts: list[Counter] = [Counter()]
        self.moves: list[dict[str, int]] = [{}]
        for string in strings:
            state = 0
            for symbol in string:
                self.counts[state][symbol] += 1
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = len(self.moves)
                    self.counts.append(Counter())
                    self.moves.append({})
                state = self.moves[state][symbol]
            self.counts[state][END] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge()
        self._trim()

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states' continuations agree within Hoeffding's bound, all the way down."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            slack = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.counts[a][s] / n - self.counts[b][s] / m) > slack for s in self.counts[a].keys() | self.counts[b].keys()):
                return False
            pairs += [(self.moves[a][s], self.moves[b][s]) for s in self.moves[a].keys() & self.moves[b].keys()]
        return True

    def _gap(self, a: int, b: int) -> float:
        """How far two states' next-symbol shares lie apart."""
        n, m = self.counts[a].total(), self.counts[b].total()
        return sum(abs(self.counts[a][s] / n - self.counts[b][s] / m) for s in self.counts[a].keys() | self.counts[b].keys())

    def _fold(self, into: int, tree: int) -> None:
        """Add a subtree's counts to the state it is merged into."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a].update(self.counts[b])
            for symbol, target in self.moves[b].items():
                if symbol in self.moves[a]:
                    pairs.append((self.moves[a][symbol], target))
                else:
                    self.moves[a][symbol] = target

    def _merge(self) -> None:
        """Keep a core of distinct states; merge each state on its fringe into it, or add it to it."""
        core = [0]
        while True:
            fringe = [(s, c, t) for s in core for c, t in self.moves[s].items() if t not in core]
            if not fringe:
                return
            source, symbol, state = max(fringe, key=lambda f: (self.counts[f[2]].total(), -f[2]))
            match = min((s for s in core if self._alike(s, state)), key=lambda s: self._gap(s, state), default=None)
            if match is None:
                core.append(state)
            else:
                self.moves[source][symbol] = match
                self._fold(match, state)

    def _trim(self) -> None:
        """Number the reachable states anew and forget the rest."""
        order = [0]
        for state in order:
            order += [t for t in dict.fromkeys(self.moves[state].values()) if t not in order]
        number = {s: i for i, s in enumerate(order)}
        self.counts = [self.counts[s] for s in order]
        self.moves = [{c: number[t] for c, t in self.moves[s].items()} for s in order]

    def log_likelihood(self, string: str, alphabet: int = 66) -> float:
        """Natural log of the string's probability, smoothed for unseen symbols."""
        state, total = 0, 0.0
        for symbol in (*string, END):
            counts = self.counts[state]
            total += math.log((counts[symbol] + 0.1) / (counts.total() + 0.1 * alphabet))
            state = self.moves[state].get(symbol, 0)
        return total


def count_pairs(text: str, counts: np.ndarray) -> None:
    """Add the character pairs of a text's ordinary words, which are all letters, to a table of 128 by 128.

    A space stands for a word's start and end. Characters outside ASCII, which
    no token holds, count as 127.
    """
    words = " ".join(["", *(w for w in text.split() if w.isalpha()), ""])
    codes = np.frombuffer(words.encode("utf-32-le"), np.uint32)
    codes = np.minimum(codes, 127).astype(np.uint16)
    if len(codes) > 2:
        counts += np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128)


class WordModel:
    """Character pairs of ordinary words: what a token is if it is no credential.

    It holds shares and not counts, so a token's likelihood does not hang on
    the size of the corpus.
    """

    def __init__(self, pairs: dict[str, dict[str, int]]):
        self.shares = {a: {b: n / sum(after.values()) for b, n in after.items()} for a, after in pairs.items()}

    def log_likelihood(self, string: str, alphabet: int = 66) -> float:
        return sum(
            math.log((1 - ANY_PAIR) * self.shares[a].get(b, 0.0) + ANY_PAIR / alphabet) if a in self.shares else -math.log(alphabet)
            for a, b in zip(" " + string, string + " ")
        )


class SecretScanner:
    """Fixed patterns plus one inferred automaton per kind of credential."""

    def __init__(self, examples: dict[str, list[str]], pairs: dict[str, dict[str, int]]):
        self.automata = {kind: Automaton(sorted(values)) for kind, values in sorted(examples.items())}
        self.words = WordModel(pairs)

    def gain(self, token: str) -> tuple[float, str]:
        """The best automaton's gain per character over ordinary words and numbers, and its kind."""
        plain = self.words.log_likelihood(token)
        if token.isdigit():
            plain = max(plain, -len(token) * math.log(10))
        return max(((a.log_likelihood(token) - plain) / (len(token) + 1), k) for k, a in self.automata.items())

    def scan(self, text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
        """Pattern matches, and further tokens in a learned format.

        Every token that overlaps no pattern match is scored.
        """
        base = base_spans(text)
        learned = []
        if self.automata:
            for m in TOKEN.finditer(text):
                if not any(s < m.end() and m.start() < e for s, e, _ in base):
                    gain, kind = self.gain(m[0])
                    if gain >= MIN_GAIN:
                        learned.append((m.start(), m.end(), f"like_{kind}"))
        return base, learned


def joined(spans: Iterable[tuple[int, int, str]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def least_hashed(values: Iterable[str]) -> list[str]:
    """The EXAMPLES values of least hash."""
    return heapq.nsmallest(EXAMPLES, values, key=lambda v: hashlib.md5(v.encode()).digest())


def fit_scanner(docs: DataFrame) -> SecretScanner:
    """Infer formats from credentials that a keyword or prefix labels anywhere in the documents.

    Of each kind, the EXAMPLES credentials of least hash are learned from,
    however rare the kind is. Ordinary words are those of all documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        credentials: dict[str, set[str]] = defaultdict(set)
        counts = np.zeros(128 * 128, np.int64)
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py()
                for start, end, kind in base_spans(text):
                    credentials[kind].add(ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end])
                    if len(credentials[kind]) > 10 * EXAMPLES:
                        credentials[kind] = set(least_hashed(credentials[kind]))
                count_pairs(text, counts)
        rows = [(kind, value, 1) for kind, values in credentials.items() for value in least_hashed(values)]
        rows += [(AFTER + chr(pair // 128), chr(pair % 128), int(counts[pair])) for pair in np.nonzero(counts)[0]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["kind", "value", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    found = texts.mapInArrow(run, "kind string, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    # No character has more than 128 followers, so only credentials are left out here.
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.md5("value"), "value"))
    examples: dict[str, list[str]] = defaultdict(list)
    pairs: dict[str, dict[str, int]] = defaultdict(dict)
    for row in found.withColumn("place", place).where(F.col("place") <= EXAMPLES).collect():
        if row["kind"].startswith(AFTER):
            pairs[row["kind"].removeprefix(AFTER)][row["value"]] = row["n"]
        else:
            examples[row["kind"]].append(row["value"])
    return SecretScanner(examples, pairs)


def scan_documents(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Per row: counts by pattern, pattern spans, all spans, and the text with every span masked.

    Positions count code points, ends excluded. A NULL text counts as empty
    and stays NULL when masked.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scanner)
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                base, learned = shared.value.scan(value.as_py() or "")
                kinds = Counter(k for _, _, k in base)
                every = sorted(base + learned, key=lambda s: (s[0], (*KINDS, s[2]).index(s[2])))
                rows.append((*(kinds[k] for k in KINDS), joined(base), joined(every)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string"
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same documents with every credential in ``text`` replaced by a mark; ``n_chars`` follows."""
    scanner = fit_scanner(docs)
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    @F.pandas_udf("string")
    def masked(texts):
        def one(text):
            if text is None:
                return None
            base, learned = shared.value.scan(text)
            parts, at = [], 0
            for start, end, _ in sorted(base + learned):
                if start >= at:
                    parts += [text[at:start], MASK]
                at = max(at, end)
            return "".join([*parts, text[at:]])

        return texts.map(one)

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
