"""Count byte-level BPE tokens with a finite-state transducer compiled from the tokenizer's file.

Which token ends at a place of a word depends on few things: the text since the longest suffix that could
still grow into a token, and the tokens that end at those places.  These are the states of a deterministic
transducer over bytes.  Its transitions carry the change in the number of tokens, so a word is counted by
walking it once.  States are compiled when first met and kept for all texts that a worker reads.

Long texts are cut before a single space between two words.  There the splitting rule is in the same state
whatever came before, so the state map of a piece is constant and the pieces' counts compose by addition.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.tables import read_table

# How this family of tokenizers splits text before merging; \s and \S are Unicode white space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(
        r"[^\s", r"[^\p{White_Space}"
    ).replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
)
CUT = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
PIECE = 1 << 16  # characters after which a text is cut at the next certain boundary
KNOWN_WORDS = 200_000  # bounds on what a worker remembers; it starts anew beyond them
KNOWN_STATES = 250_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """Counts the tokens of texts as the tokenizer in ``path`` (JSON, byte-level BPE) would make them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(to_bytes(a), to_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.prefixes = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        # A state lists, for each open suffix from the longest to the empty one, (suffix, token that ends
        # before it, tokens up to there relative to the latest place).
        start = ((b"", b"", 0),)
        self.states = {start: 0}
        self.opened = [start]
        self.steps: list[dict[int, tuple[int, int]]] = [{}]
        self.words: dict[str, int] = {}

    def merge(self, text: bytes) -> list[bytes]:
        """The tokens of a short byte string by the merge rules themselves."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` can be the next token after ``before``."""
        pair = (before, token)
        if pair not in self.fits:
            self.fits[pair] = self.merge(before + token) == ([before, token] if before else [token])
        return self.fits[pair]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition from ``state`` on ``byte``: the next state and the change in the token count."""
        letter, opened = bytes([byte]), self.opened[state]
        last, change = next(
            (suffix + letter, count + 1)
            for suffix, before, count in opened
            if suffix + letter in self.tokens and self._follows(before, suffix + letter)
        )
        following = tuple(
            (suffix + letter, before, count - change) for suffix, before, count in opened if suffix + letter in self.prefixes
        ) + ((b"", last, 0),)
        if following not in self.states:
            self.states[following] = len(self.opened)
            self.opened.append(following)
            self.steps.append({})
        self.steps[state][byte] = found = (self.states[following], change)
        return found

    def count_word(self, word: str) -> int:
        """Walk the transducer over one word."""
        state = total = 0
        for byte in word.encode():
            step = self.steps[state].get(byte) or self._compile(state, byte)
            state = step[0]
            total += step[1]
        return total

    def _count_piece(self, piece: str) -> int:
        words, total = self.words, 0
        for word in SPLIT.findall(piece):
            n = words.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) <= 64:
                    words[word] = n
            total += n
        if len(words) > KNOWN_WORDS:
            words.clear()
        if len(self.opened) > KNOWN_STATES:
            self._restart()
        return total

    def count(self, text: str) -> int:
        """Number of tokens; a special token's string inside the text is one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self._count_piece(piece) for part in parts for piece in pieces(part))


def pieces(text: str) -> Iterator[str]:
    """Cut a text where a new word is certain to begin."""
    start = 0
    while len(text) - start > PIECE and (cut := CUT.search(text, start + PIECE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(tokenizer: str):
    """A function of a text column: its number of tokens (long); null and empty texts have none.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can open.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer)
        return pa.array([counter.count(t.as_py()) if t.is_valid else 0 for t in texts], pa.int64())

    return count


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document of ``<root>/documents.parquet``, and whether it exceeds ``limit``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(path)(docs["text"]).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
