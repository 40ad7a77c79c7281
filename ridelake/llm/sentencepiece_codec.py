"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer.  Its pieces, scores and normaliser are read
from it and rebuilt as a tokenizers pipeline, which encodes whole batches on
several threads.  What the rebuilt tokenizer gives is compared with the
SentencePiece library itself.
"""

from __future__ import annotations

import array
import functools
import itertools
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.workspace import send_package

SPACE = "▁"
#: Numbers that the file format gives to piece and model types.
UNKNOWN, CONTROL, BYTE = 2, 3, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        length = {1: 8, 5: 4}.get(kind) or varint()
        yield number, data[at : at + length]
        at += length


@dataclass
class Model:
    """What a SentencePiece model file says about encoding."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    escape_spaces: bool = True


def parse_model(data: bytes) -> Model:
    """Read a serialised model; fields that it leaves out have the format's defaults."""
    model = Model()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append(piece.get(1, b"").decode())
            model.scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
            model.kinds.append(piece.get(3, 1))
        elif number == 2:
            trainer = dict(_fields(value))
            model.model_type = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix = bool(rules.get(3, 1))
            model.remove_extra_spaces = bool(rules.get(4, 1))
            model.escape_spaces = bool(rules.get(5, 1))
    return model


def _merges(model: Model) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, the best-scored piece first."""
    usable = {p: i for i, p in enumerate(model.pieces) if model.kinds[i] not in (UNKNOWN, CONTROL, BYTE)}
    found = []
    for piece, i in usable.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in usable and right in usable:
                found.append((-model.scores[i], usable[left], usable[right], left, right))
    return [pair[3:] for pair in sorted(found)]


def build_tokenizer(model: Model):
    """A tokenizers pipeline that encodes and decodes like ``model``."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    unknown = next((i for i, kind in enumerate(model.kinds) if kind == UNKNOWN), None)
    if model.model_type == BPE:
        core = models.BPE(
            {p: i for i, p in enumerate(model.pieces)}, _merges(model), fuse_unk=True,
            unk_token=None if unknown is None else model.pieces[unknown], byte_fallback=model.byte_fallback,
        )
    elif model.model_type == UNIGRAM:
        core = models.Unigram(list(zip(model.pieces, model.scores)), unknown, model.byte_fallback)
    else:
        raise ValueError(f"model type {model.model_type} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.escape_spaces:
        steps.append(normalizers.Replace(" ", SPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in model.pieces):
        # no piece reaches over the start of a word, so words can be encoded, and remembered, one by one
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    last = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *last])
    return tokenizer


class Codec:
    """Encodes and decodes texts, and remembers the tokens of words it has met.

    New words are encoded as one multithreaded batch and compared with the
    SentencePiece library.  Where pieces may reach over the start of a word,
    whole texts take the place of words.
    """

    #: Words to remember before those that have not been met since the last time are forgotten.
    CAPACITY = 400_000

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.model = parse_model(data)
        self.tokenizer = build_tokenizer(self.model)
        self.by_word = self.tokenizer.pre_tokenizer is not None
        self._line_tokenizer = Tokenizer(self.tokenizer.model)
        if self.by_word:
            self._line_tokenizer.pre_tokenizer = self.tokenizer.pre_tokenizer
        self._reference = SentencePieceProcessor(model_proto=data)
        self._split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._different: set[str] = set()
        self._bytes = [
            bytes([int(piece[1:-1], 16)]) if kind == BYTE else piece.replace(SPACE, " ").encode()
            for piece, kind in zip(self.model.pieces, self.model.kinds)
        ]

    def _words(self, text: str) -> list[str]:
        if self.model.charsmap or self.model.remove_extra_spaces or not self.model.escape_spaces:
            text = self.tokenizer.normalizer.normalize_str(text)
        else:
            text = (" " + text if self.model.dummy_prefix else text).replace(" ", SPACE)
        return self._split(text) if self.by_word else [text]

    def _learn(self, words: list[str]) -> None:
        # words that begin like one and hold more than spaces can share a line without changing each other's tokens
        lone = [w for w in words if not self.by_word or w[0] != SPACE or w[-1] == SPACE]
        shared = list(set(words).difference(lone)) if lone else words
        lines = [shared[i : i + 256] for i in range(0, len(shared), 256)] + [[w] for w in lone]
        skip = 1 if self.model.dummy_prefix else 0
        found = self._line_tokenizer.encode_batch_fast(["".join(line) for line in lines], add_special_tokens=False)
        for line, encoding in zip(lines, found):
            expected = self._reference.encode([word[skip:].replace(SPACE, " ") for word in line])
            if encoding.ids != list(itertools.chain.from_iterable(expected)):
                own = [e.ids for e in self._line_tokenizer.encode_batch_fast(line, add_special_tokens=False)]
                # of an empty text nothing is left here but the mark of the first word, for which the library gives nothing
                self._different.update(w for w, a, b in zip(line, own, expected) if a != b and w[skip:])
                expected = own
            self._known.update((word, array.array("i", ids).tobytes()) for word, ids in zip(line, expected))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The tokens of each text, and whether the SentencePiece library gives the same for all its words."""
        split = [self._words(text) if text else [] for text in texts]
        new = set().union(*split)
        if len(self._known) + len(new) > self.CAPACITY:
            self._older, self._known = self._known, {}
        new -= self._known.keys()
        again = new & self._older.keys()
        self._known.update((word, self._older[word]) for word in again)
        if new := new - again:
            self._learn(list(new))
        tokens = [np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.int32) for words in split]
        return tokens, [self._different.isdisjoint(words) for words in split]

    def decode(self, tokens: np.ndarray) -> str:
        """The text of ``tokens``; bytes that are no valid character become replacement characters."""
        text = b"".join(map(self._bytes.__getitem__, tokens.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def _codec(data: bytes) -> Codec:
    return Codec(data)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``tokens``, ``n_tokens``, ``decoded`` and the checks ``round_trip`` and ``parity``.

    ``decoded`` is the text that the tokens give back; ``round_trip`` says that it
    is the text itself and ``parity`` that the SentencePiece library encodes it
    to the same tokens.  An empty text has no tokens; for a NULL text all five
    are NULL.  Columns of these names in ``docs`` are replaced.  The model file
    is read once, where the job is started.
    """
    send_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        data = file.read()
    added = "tokens array<int>, n_tokens long, decoded string, round_trip boolean, parity boolean"
    docs = docs.drop("tokens", "n_tokens", "decoded", "round_trip", "parity")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), added])
    names = [*docs.columns, "tokens", "n_tokens", "decoded", "round_trip", "parity"]
    at = docs.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = part.column(at).to_pylist()
                tokens, parity = codec.encode([t or "" for t in texts])
                decoded = [codec.decode(t) for t in tokens]
                missing = np.array([t is None for t in texts])
                lengths = np.array([len(t) for t in tokens])
                offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                made = [
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens)), mask=pa.array(missing)),
                    pa.array(lengths, pa.int64(), mask=missing),
                    pa.array([None if t is None else d for t, d in zip(texts, decoded)], pa.string()),
                    pa.array([None if t is None else t == d for t, d in zip(texts, decoded)], pa.bool_()),
                    pa.array([None if t is None else p for t, p in zip(texts, parity)], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names)

    return docs.mapInArrow(encode, schema)
