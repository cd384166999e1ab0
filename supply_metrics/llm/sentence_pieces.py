"""SentencePiece ids of whole texts, and texts from ids, for models with BPE pieces.

Encoding is a Viterbi search from left to right with one backpointer for each position:
a piece may follow another only if merging the two strings gives just these two pieces,
which leaves exactly one last piece for every prefix. Only positions within the longest
piece's length can still be built on. As soon as all paths from there meet at one
boundary, the pieces before it are final and are given out, so memory doesn't grow with
the text. Words whose borders no piece can cross are remembered. Where no piece joins
letters with other signs, a word also ends between them, so "end", "end," and "end." share
one search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from supply_metrics.llm.storing import table
from supply_metrics.llm.vocabulary import vocabulary_path

SPACE = "▁"
REMEMBERED = 250_000
NEVER = float("-inf")


class PieceModel(dict):
    """A model's pieces; as a dict it holds the ids of words seen before, as the bytes of an int32 array."""

    def __init__(self, path: str):
        super().__init__()
        self.before: dict[str, bytes] = {}
        self.library = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.codes = {p: np.int32(i).tobytes() for p, i in self.pieces.items()}
        self.scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.longest = max(map(len, self.pieces))
        self.signs = {p for p in self.pieces if len(p) == 1}
        self.endings = Automaton()
        for p in self.pieces:
            self.endings.add_word(p, p)
        self.endings.make_automaton()
        self.written = [b""] * size
        for p, i in self.pieces.items():
            self.written[i] = p.replace(SPACE, " ").encode()
        for b, i in self.bytes.items():
            self.written[i] = bytes([b])
        self.words = self.word_pattern()
        self.history = lru_cache(1 << 17)(self.merge)
        self.follows = lru_cache(1 << 18)(self.stay_apart)

    def word_pattern(self) -> re.Pattern[str]:
        """Cuts a text only where no piece can lie across."""
        letters = "".join(sorted(filter(str.isalpha, self.signs)))
        for word in (f"[{letters}]+|[^{SPACE}{letters}]+" if letters else "", f"[^{SPACE}]+"):
            pattern = re.compile(f"{SPACE}*(?:{word})|{SPACE}+")
            if word and all(map(pattern.fullmatch, self.pieces)):
                return pattern
        return re.compile(".+", re.S)

    def merge(self, text: str) -> list[tuple[float, str, str]]:
        """What becomes of a short string: the best-scored neighbours are merged first, the leftmost of equals.

        Before each merge, and after the last: the neighbours' score, the first and the last part.
        """
        parts, steps = list(text), []
        while True:
            score, i = max(((self.scores.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(NEVER, 0))
            steps.append((score, parts[0], parts[-1]))
            if score == NEVER:
                return steps
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]

    def stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging the two strings together gives ``before`` (a piece, or nothing) and ``piece``."""
        right = self.history(piece)
        if right[-1][1] != piece or not before:
            return right[-1][1] == piece
        left, i, j = self.history(before), 0, 0
        while True:
            (in_left, _, last), (in_right, first, _) = left[i], right[j]
            across = self.scores.get(last + first, NEVER)
            if across > in_left and across >= in_right:
                return False
            if in_left == in_right == NEVER:
                return True
            if in_left >= in_right:
                i += 1
            else:
                j += 1

    def search(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, each given out once no later sign can change it."""
        last, done, size = {0: ""}, 0, len(text)
        follows, longest = self.follows, self.longest
        matches = self.endings.iter(text)  # by end, the longest first, which is most often the right one
        at, piece = next(matches, (size, ""))
        for end in range(1, size + 1):
            found = None
            while at == end - 1:
                if found is None and (before := last.get(end - len(piece))) is not None and follows(before, piece):
                    found = piece
                at, piece = next(matches, (size, ""))
            last[end] = found or text[end - 1]  # a sign that is no piece stands alone
            if end == size or end % longest == 0:
                open_ends = {end} if end == size else {p for p in last if p > end - longest}
                while len(open_ends) > 1:
                    latest = max(open_ends)
                    open_ends.remove(latest)
                    open_ends.add(latest - len(last[latest]))
                back = meeting = open_ends.pop()
                path = []
                while back > done:
                    path.append(last[back])
                    back -= len(last[back])
                yield from reversed(path)
                done = meeting
                if end < size:
                    last = {p: piece for p, piece in last.items() if p >= done}

    def within_window(self, word: str) -> bytes:
        """The ids of a word that the window holds whole and whose signs all are pieces."""
        last, settled, follows = [""] * (len(word) + 1), -1, self.follows
        for at, piece in self.endings.iter(word):
            if at != settled and follows(last[at + 1 - len(piece)], piece):
                last[at + 1], settled = piece, at
        path, at = [], len(word)
        while at:
            path.append(self.codes[last[at]])
            at -= len(last[at])
        return b"".join(path[::-1])

    def ids(self, word: str) -> bytes:
        if len(word) <= 4 * self.longest and self.signs.issuperset(word):
            return self.within_window(word)
        found: list[int] = []
        for p in self.search(word):
            if p in self.pieces:
                found.append(self.pieces[p])
            else:
                found.extend([self.bytes[b] for b in p.encode()] if self.bytes else [self.library.unk_id()])
        return np.array(found, np.int32).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word) or self.ids(word)
        if len(word) <= 4 * self.longest:
            if len(self) >= REMEMBERED:  # words used since the last time stay
                self.before = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(self.library.normalize(text)))), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text without the space that the model puts before it; broken characters become U+FFFD."""
        return b"".join(map(self.written.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_all(texts: pa.Array, model: str) -> pa.ListArray:
    found = [piece_model(model).encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))


def decode_all(lists: pa.ListArray, model: str) -> pa.StringArray:
    ids, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))
    return pa.array([piece_model(model).decode(x.tolist()) for x in np.split(ids, ends)[:-1]], pa.string())


def piece_ids(text: Column, model: str) -> Column:
    """The ids (``array<int>``) of each whole text; none for an empty or NULL one."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_all(texts, model)

    return encode(text.cast("string"))


def piece_text(ids: Column, model: str) -> Column:
    """The text of each list of ids; empty for an empty or NULL one."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_all(lists, model)

    return decode(ids)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids``, ``round_trip`` for each row: whether decoding gives the text back.

    It doesn't for texts with the model's own sign for a space, which reads as a space.
    Both directions share one pass: Spark would encode again for a second column made from the ids.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode_all(batch.column(1), model)
            same = pc.equal(decode_all(ids, model), batch.column(1).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pc.list_value_length(ids), same], ["doc_id", "ids", "n_ids", "round_trip"])

    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_ids int, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, checked by decoding them."""
    return encode_documents(table(spark, folder, "documents"), vocabulary_path("piece_bpe_32k.model"))
