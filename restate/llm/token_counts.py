"""Token counts of texts under a byte-pair vocabulary, from a finite-state transducer."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restate.llm.tables import utf8

# Entries that a worker keeps of each table; beyond that it starts afresh.
KEPT_CHUNKS, KEPT_STATES, KEPT_PAIRS = 400_000, 150_000, 400_000
# Longer chunks are not remembered.
LONG_CHUNK = 64
NEVER = float("-inf")


class State(dict):
    """A state of the transducer: each character leads to the next state and a change in tokens.

    ``open`` lists the places from which a longer piece may still begin, the earliest first: what
    was read since, the last token before that place, and the tokens up to there less those so far.
    """

    __slots__ = ("machine", "open")

    def __init__(self, machine: TokenTransducer, open_: tuple[tuple[str, str, int], ...]):
        self.machine, self.open = machine, open_

    def __missing__(self, char: str) -> tuple[State, int]:
        known = self[char] = self.machine.step(self.open, char)
        return known


class TokenTransducer(dict):
    """Counts a text's tokens with a deterministic transducer compiled from its vocabulary.

    The last token of a text's beginning is the longest piece that ends there and can stand beside
    the last token before it; two pieces can if merging their joined text leaves them apart. Only
    places from which the text so far is the start of a piece matter for what follows, so states
    are few and recur. States and transitions are made when a text first needs them.

    No piece has a space after another character or contains a line break, so the machine is back
    at its start wherever such a place is reached. Texts are cut there, and the map of each chunk
    from start to start is just a count. The object itself, a mapping, keeps these maps.
    """

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.score = {model.id_to_piece(i).replace("▁", " "): model.get_score(i)
                      for i in range(model.get_piece_size()) if not any(f(i) for f in special)}
        if model.normalize("ﬁ a  b\n") != "▁ﬁ▁a▁▁b\n" or any(
                "\n" in p or " " in p.lstrip(" ") for p in self.score):
            raise ValueError(f"{model_file}: only vocabularies without text normalisation whose pieces "
                             "have spaces at their start alone can be compiled")
        self.begins = {p[:i] for p in self.score for i in range(1, len(p))}
        self.beside: dict[tuple[str, str], bool] = {}
        self.grown: dict[str, tuple] = {}  # one entry for each piece at most, and for foreign characters
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = State(self, (("", "", 0),))

    def borders(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]], bool]:
        """How a piece's first and last part grow while its best-scored neighbours are joined.

        Each part comes with the lowest score among the joins that lead to the next one. The last
        value tells whether a single part is left in the end. Of equal scores the first goes first.
        """
        known = self.grown.get(piece)
        if known is not None:
            return known
        parts = list(piece)
        score = self.score.get
        joined = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        firsts, lasts = [], []
        first = last = math.inf
        while joined and (best := max(joined)) > NEVER:
            i = joined.index(best)
            first, last = min(first, best), min(last, best)
            if i == 0:
                firsts.append((parts[0], first))
                first = math.inf
            if i == len(joined) - 1:
                lasts.append((parts[-1], last))
                last = math.inf
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], NEVER)
        known = [*firsts, (parts[0], NEVER)], [*lasts, (parts[-1], NEVER)], len(parts) == 1
        self.grown[piece] = known
        return known

    def can_follow(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays a token of its own after ``before`` (empty at the start).

        Both grow as they would alone until the parts that meet at the border are the best pair.
        """
        fits = self.beside.get((before, piece))
        if fits is None:
            if len(self.beside) > KEPT_PAIRS:
                self.beside.clear()
            fits = self.beside[before, piece] = self.borders(piece)[2] and (not before or self.apart(before, piece))
        return fits

    def apart(self, before: str, piece: str) -> bool:
        lasts, firsts = self.borders(before)[1], self.borders(piece)[0]
        i = j = 0
        while True:
            (left, left_next), (right, right_next) = lasts[i], firsts[j]
            across = self.score.get(left + right, NEVER)
            if across > left_next and across >= right_next:
                return False
            if left_next == right_next == NEVER:
                return True
            if left_next >= right_next:
                i += 1
            else:
                j += 1

    def step(self, open_: tuple[tuple[str, str, int], ...], char: str) -> tuple[State, int]:
        longer = [(read + char, before, tokens) for read, before, tokens in open_]
        for piece, before, tokens in longer:
            if piece in self.score and self.can_follow(before, piece):
                added = tokens + 1
                break
        else:  # a character outside the vocabulary becomes one token for each of its bytes
            piece, added = char, len(char.encode())
        kept = (*((read, before, tokens - added) for read, before, tokens in longer if read in self.begins),
                ("", piece, 0))
        state = self.states.get(kept)
        if state is None:
            state = self.states[kept] = State(self, kept)
        return state, added

    def __missing__(self, chunk: str) -> int:
        if len(self.states) > KEPT_STATES:
            self.reset()
        state, tokens = self.start, 0
        for char in chunk:
            state, added = state[char]
            tokens += added
        if len(self) > KEPT_CHUNKS:
            self.clear()
        if len(chunk) <= LONG_CHUNK:
            self[chunk] = tokens
        return tokens

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text: running sums of the chunks' counts, read off at the texts' ends."""
        chunks, ends, breaks = [], [0], []
        for text in texts:
            if text:
                chunks += CHUNK.findall(" " + text.replace("▁", " "))
            ends.append(len(chunks))
            breaks.append(text.count("\n"))
        running = np.zeros(len(chunks) + 1, np.int64)
        np.cumsum(np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks)), out=running[1:])
        return np.diff(running[ends]) + np.array(breaks, np.int64)


CHUNK = re.compile(r" *[^ \n]+| +")


@lru_cache(maxsize=1)
def transducer(model_file: str) -> TokenTransducer:
    return TokenTransducer(model_file)


def count_tokens(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Count the tokens of every whole text as the vocabulary's own library does.

    ``model_file`` is a SentencePiece byte-pair model that each executor can open, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names there. No begin, end or other
    special tokens are added, and their strings inside a text are ordinary text.

    Returns for each row: id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    Null and empty texts have no tokens. Repeated rows are counted each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for batch in batches:
            sizes = pc.binary_length(batch.column("text"))
            counts = []
            for start in range(0, batch.num_rows, 256):
                texts = batch.column("text").slice(start, 256).to_pylist()
                counts.append(machine.count([t.decode("utf-8", "replace") for t in texts]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), sizes.cast(pa.int64()),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
