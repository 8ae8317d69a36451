"""Byte-pair encoding with a deterministic automaton over tokens.

The automaton reads tokens and accepts exactly the sequences that the merges
produce. It starts with one state that every byte leads back to. Each merge of
``u`` and ``v`` into ``w`` then adds one gadget:

- after ``u``, the arc for ``v`` is cut, since the pair no longer stays apart;
- wherever ``u`` could be read and ``v`` after it, an arc for ``w`` appears;
- ``w`` leads to a copy of the state that ``v`` led to.

A state is thus named by the last token, and differs from its origin by the
arcs that later gadgets cut. The automaton keeps the gadgets in order and works
an arc out when it is first asked for, which spares it the product of states
and vocabulary. Exactly one path spells a word, so encoding walks the word from
left to right and steps back where a path ends.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Distinct words and arcs that one process remembers before it starts afresh.
_REMEMBER = 400_000
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_signs() -> list[str]:
    """The printable sign that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeAutomaton:
    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str = "</w>"):
        self.vocab, self.end = vocab, end
        self.cut: dict[tuple[str, str], int] = {}  # arc and the gadget that cuts it
        self.made: dict[str, tuple[int, str, str]] = {}  # token, its gadget and parts
        for k, (u, v) in enumerate(merges, 1):
            self.cut.setdefault((u, v), k)
            self.made.setdefault(u + v, (k, u, v))
        self.inner = {t for t in vocab if not t.endswith(end)}
        self.longest_end = max((len(t) - len(end) for t in vocab if t.endswith(end)), default=0)
        self.reach: dict[str, int] = {}  # length of the longest inner token by its first three signs
        for t in self.inner:
            self.reach[t[:3]] = max(self.reach.get(t[:3], 0), len(t))
        self.arcs: dict[tuple[str, str], bool] = {}

    def has_arc(self, after: str, token: str) -> bool:
        """Whether ``token`` can follow ``after`` once all gadgets are in place."""
        key = (after, token)
        found = self.arcs.get(key)
        if found is None:
            if len(self.arcs) > _REMEMBER:
                self.arcs.clear()
            found = self.arcs[key] = self._trace(after, token)
        return found

    def _trace(self, x: str, y: str) -> bool:
        now = len(self.cut) + len(self.made) + 1
        none = (0, "", "")
        while True:
            if self.cut.get((x, y), now) < now:
                return False
            i, _, right = self.made.get(x, none)
            j, left, second = self.made.get(y, none)
            if not i and not j:
                return True
            now = max(i, j)
            if j > i:
                if left == second == x:  # of three equal tokens, the first two merge
                    return False
                y = left
            elif i > j:
                x = right
            else:
                x, y = right, left

    def spell(self, word: str) -> list[str]:
        """The tokens of a word, given as byte signs.

        The longest token that has an arc is taken first. Only one path leads
        to each place in the word, so a place without a way on is dead for good.
        """
        n, end, vocab, inner, has_arc, reach = len(word), self.end, self.vocab, self.inner, self.has_arc, self.reach.get
        out: list[str] = []
        dead: set[int] = set()
        i, size, last = 0, n, ""
        while i < n:
            if size >= n - i:
                size = n - i
                if size <= self.longest_end:
                    token = word[i:] + end
                    if token in vocab and (not last or has_arc(last, token)):
                        out.append(token)
                        break
                size -= 1
            size = min(size, reach(word[i : i + 3], 2))
            while size:
                token = word[i : i + size]
                if token in inner and i + size not in dead and (not last or has_arc(last, token)):
                    break
                size -= 1
            if size:
                out.append(token)
                i, last, size = i + size, token, n
            else:
                dead.add(i)
                size = len(out.pop())
                i -= size
                size -= 1
                last = out[-1] if out else ""
        return out


class WordTokenizer:
    """A byte-level BPE vocabulary with word ends, read from its JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.splits = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        (pattern,) = (p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern).findall
        self.signs = {b: s for b, s in enumerate(_byte_signs())}
        #: What each id stands for: the label of its arc.
        self.labels = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.known: dict[str, bytes] = {}

    def _learn(self, word: str) -> bytes:
        tokens = self.automaton.spell("".join(map(self.signs.__getitem__, word.encode())))
        return array("I", map(self.automaton.vocab.__getitem__, tokens)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        parts: list[bytes] = []
        at = 0
        for m in self.splits.finditer(text):
            parts += self._plain(text[at : m.start()])
            parts.append(array("I", [self.special[m[0]]]).tobytes())
            at = m.end()
        parts += self._plain(text[at:])
        return b"".join(parts)

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of the ids. Vocabularies with word ends keep them, and a space stands between tokens."""
        return " ".join(map(self.labels.__getitem__, ids))

    def _plain(self, text: str) -> list[bytes]:
        if not text.isascii():
            # A capital sigma becomes the inner form wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        if len(self.known) > _REMEMBER:
            self.known.clear()
        text = text.lower()
        if _SEPARATORS.search(text):  # str.split() takes these for white space, the pattern doesn't
            return [self._chunk(text)]
        known, learn = self.known, self._chunk
        return [known.get(w) or learn(w) for w in text.split()]

    def _chunk(self, text: str) -> bytes:
        """The same for a stretch between white space, which words never cross."""
        whole = b"".join(map(self._learn, self.words(text)))
        if len(text) < 100:
            self.known[text] = whole
        return whole


_loaded: dict[str, WordTokenizer] = {}


def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def encode_texts(docs: DataFrame, vocabulary: str, ids: bool = True) -> DataFrame:
    """All columns of ``docs`` and what the tokenizer makes of ``text``.

    ``vocabulary`` is a path that every executor can open. Added are
    ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` (digests of the ids as
    little-endian 32-bit integers and of the decoded text), and with ``ids``
    the ``token_ids`` themselves. Null counts as empty text, which has no
    tokens. Columns that already have these names are replaced.
    """
    new = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * ids
    docs = docs.drop(*new)
    place = docs.columns.index("text")
    kinds = [T.LongType(), T.StringType(), T.StringType(), T.ArrayType(T.IntegerType())]
    schema = T.StructType([*docs.schema.fields, *map(T.StructField, new, kinds)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = []
                for text in part.column(place):
                    raw = tokenizer.encode(text.as_py() or "")
                    found_ids = memoryview(raw).cast("I").tolist()
                    decoded = tokenizer.decode(found_ids)
                    row = [len(found_ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()]
                    found.append(row + [found_ids] * ids)
                columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())], strict=False)]
                yield pa.record_batch([*part.columns, *columns], [*part.schema.names, *new])

    return docs.mapInArrow(encode, schema)


def decode_texts(docs: DataFrame, vocabulary: str, column: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` and ``decoded``, the text that the ids in ``column`` stand for.

    Null ids give null, no ids give empty text, and an id that the vocabulary
    lacks is an error. A column named ``decoded`` is replaced.
    """
    docs = docs.drop("decoded")
    place = docs.columns.index(column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary)
        for batch in batches:
            texts = [None if row is None else tokenizer.decode(row) for row in batch.column(place).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return docs.mapInArrow(decode, T.StructType([*docs.schema.fields, T.StructField("decoded", T.StringType())]))


def default_vocabulary(folder: str | None = None) -> str:
    """``word_bpe_49k.json`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizers' folder, or set TOKENIZER_DIR")
    return os.path.join(folder, "word_bpe_49k.json")
