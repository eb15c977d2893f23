"""Encoding of texts by a table of their distinct chunks.

No token of the supported vocabularies reaches from the end of a word into the blanks after it. A batch
of texts is therefore cut there, each distinct chunk is encoded once, and the ids are joined by position.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Unicode white space; Python's own \s also holds four separators that are no white space there.
BLANKS = "\t-\r \x85\xa0  -     　"
# How byte-level tokenizers cut words when their file has no pattern of its own.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# They write each byte as one visible character: its own in Latin-1, or the next one from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = dict(zip(sorted({*range(256)} - _VISIBLE), range(0x100, 0x200)))
WORDS_KEPT = 500_000


def cut_at_spaces(texts: pa.Array, keep_space: bool, odd: str, cut_odd: Callable[[str], list[str]]) -> pa.ListArray:
    """Cut each text at its spaces, which stay before the next word if kept; ``cut_odd`` cuts texts that match ``odd``."""
    mark = "\x01\x02"
    while pc.any(pc.match_substring(texts, mark)).as_py():
        mark += "\x02"
    by_hand = pc.match_substring_regex(texts, odd)
    marked = pc.replace_substring(texts, " ", f"{mark} " if keep_space else mark)
    if pc.any(by_hand).as_py():
        rows = [mark.join(cut_odd(x)) for x in texts.filter(by_hand).to_pylist()]
        marked = pc.replace_with_mask(marked, by_hand, pa.array(rows, pa.string()))
    return pc.split_pattern(marked, mark)


class ChunkEncoder:
    """Cuts texts with ``cut`` and encodes their distinct chunks with ``encode_all``, which gives the bytes of 32-bit ids.

    Texts that match the pattern ``uncut`` go to ``encode_whole`` instead.
    """

    def __init__(self, cut: Callable[[pa.Array], pa.ListArray], encode_all: Callable[[list[str]], list[bytes]],
                 uncut: str = "", encode_whole: Callable[[str], list[int]] | None = None):
        self.cut, self.encode_all, self.uncut, self.encode_whole = cut, encode_all, uncut, encode_whole

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL reads as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        uncut = pc.match_substring_regex(texts, self.uncut) if self.uncut else None
        if uncut is None or not pc.any(uncut).as_py():
            return self._encode_chunks(texts)
        whole = pa.array([self.encode_whole(x) for x in texts.filter(uncut).to_pylist()], pa.list_(pa.int32()))
        chosen = uncut.to_numpy(zero_copy_only=False)
        row = np.where(chosen, len(texts) - 1 + chosen.cumsum(), np.arange(len(texts)))
        return pa.concat_arrays([self._encode_chunks(pc.if_else(uncut, "", texts)), whole]).take(pa.array(row))

    def _encode_chunks(self, texts: pa.Array) -> pa.ListArray:
        chunks = self.cut(texts)
        table = chunks.flatten().dictionary_encode()
        encoded = self.encode_all(table.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(encoded), np.int32)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        chunk = table.indices.to_numpy()
        size = sizes[chunk]
        ends = np.r_[0, size.cumsum()]
        place = np.repeat((sizes.cumsum() - sizes)[chunk] - ends[:-1], size) + np.arange(ends[-1])
        offsets = chunks.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]], pa.int32()), pa.array(ids[place]))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> ChunkEncoder:
    """Encoder for a byte-level BPE file of the tokenizers library; one per file and Python worker.

    The ids equal those of ``encode(text, add_special_tokens=False)``. Only words that the worker has not
    seen lately go through the library's merges. Texts that hold the string of an added token, such as
    an end mark, are left to the library, which gives that token its own id.
    """
    tokenizer = Tokenizer.from_file(path)
    added = "|".join(re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values())
    with open(path, encoding="utf-8") as file:
        steps = json.load(file)["pre_tokenizer"]
    patterns = [x["pattern"]["Regex"] for x in steps.get("pretokenizers", []) if x["type"] == "Split"]
    split = regex.compile(patterns[0] if patterns else BYTE_LEVEL_WORDS).findall
    merge, normalizer = tokenizer.model.tokenize, tokenizer.normalizer
    leading = "" if patterns else " "
    known: dict[str, bytes] = {}

    def ids_of(word: str) -> bytes:
        found = known.get(word)
        if found is None:
            visible = word if word.isalpha() and word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            found = known[word] = array("I", [token.id for token in merge(visible)]).tobytes()
        return found

    def normalized(chunks: list[str]) -> list[str]:
        whole = "\n".join(chunks)
        # Python lowers a sigma at the end of a word differently.
        if "Σ" in whole or whole.count("\n") >= len(chunks):
            return [normalizer.normalize_str(x) for x in chunks]
        return unicodedata.normalize("NFC", whole).lower().split("\n")

    def encode_all(chunks: list[str]) -> list[bytes]:
        if len(known) > WORDS_KEPT:
            known.clear()
        if normalizer:
            chunks = normalized(chunks)
        return [ids_of(x) if x[1:].isalpha() and (x[0] == leading or x[0].isalpha()) else b"".join(map(ids_of, split(x))) for x in chunks]

    def encode_whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if patterns:
        return ChunkEncoder(lambda texts: pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "), encode_all, added, encode_whole)
    runs = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+").findall
    return ChunkEncoder(lambda texts: cut_at_spaces(texts, True, f"[{BLANKS}] | [{BLANKS}]", runs), encode_all, added, encode_whole)


@lru_cache(maxsize=2)
def piece_processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> ChunkEncoder:
    """Encoder for a sentencepiece model; one per model and Python worker.

    The library puts a space before each text, so a chunk is encoded without its own first space.
    Where the model has pieces with a word before a space, and in texts that hold the library's own
    sign for a space, texts are encoded whole.
    """
    processor = piece_processor(path)
    apart = not any(re.search("[^▁]▁", processor.id_to_piece(i)) for i in range(processor.get_piece_size()))

    def cut_odd(text: str) -> list[str]:
        return [text] if "▁" in text else [x[1:] for x in re.findall(r" +[^ ]+(?: +\Z)?|\A +\Z", f" {text}")]

    def cut(texts: pa.Array) -> pa.ListArray:
        if apart:
            return cut_at_spaces(texts, False, "  |^ | $|▁", cut_odd)
        return pa.ListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int32()), texts)

    def encode_all(chunks: list[str]) -> list[bytes]:
        return [array("i", x).tobytes() for x in processor.encode(chunks, num_threads=1)]

    return ChunkEncoder(cut, encode_all)
