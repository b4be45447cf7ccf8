"""Token ids of whole texts, exactly as the tokenizer libraries give them.

Byte-pair encoders never merge across the pieces that their pre-tokenizer cuts, and for
the supported patterns a space before a visible character always begins a new piece. So
a text's ids are the ids of its space-separated pieces in a row, and frequent pieces need
encoding only once per worker. Texts for which this does not hold (runs of white space, or
special strings inside the text) are encoded whole.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

from ledgerlake.llm.texts import STRING_CACHES

# Pre-tokenizer patterns that match no white space, so spaces only separate.
SPACE_FREE_PATTERNS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
# Stands for the part of a text that is encoded apart; no text with this character is cut.
BETWEEN = "\x00"
# Marks that often follow a word directly.
CLOSING = ".,;:!?*$%&#|)"
# Control characters that Python counts as white space and the tokenizers do not, and the one above.
CONTROLS = "\x1c\x1d\x1e\x1f" + BETWEEN


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    At most ``remembered`` pieces are kept, those seen first, which holds the frequent
    ones; others are encoded each time they occur.
    """

    def __init__(self, path: str, remembered: int = 250_000):
        self.known: dict[str, bytes] = {BETWEEN: b""}
        self.tails: dict[str, bytes] = {}
        self.remembered = remembered
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode_whole = lambda texts: [array("I", x).tobytes() for x in model.encode(texts, num_threads=1)]
            self.mode, self.special = None, []
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.encode_whole = lambda texts: [
            array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as f:
            layout = json.load(f)
        self.special = [x["content"] for x in layout.get("added_tokens") or []]
        cut = layout.get("pre_tokenizer") or {}
        first = (cut.get("pretokenizers") or [{}])[0]
        self.mode = None
        if cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut.get("add_prefix_space") and not layout.get("normalizer"):
            self.mode = " "
            # A piece's first byte is its only space or line feed; the vocabulary writes them so.
            self.edges = np.zeros(tokenizer.get_vocab_size(), bool)
            self.edges[[i for token, i in tokenizer.get_vocab().items() if token[0] in "\u0120\u010a"]] = True
        elif first.get("type") == "Split" and first.get("invert") and first["pattern"].get("Regex") in SPACE_FREE_PATTERNS:
            self.mode = ""
            # Words in lower case need neither normalising nor cutting, and their last id ends them.
            self.plain = Tokenizer(tokenizer.model)
            self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            self.edges = np.zeros(tokenizer.get_vocab_size(), bool)
            self.edges[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, encoded as one text and cut where a piece begins."""
        if not pieces:
            return []
        if self.mode:
            ids = np.frombuffer(self.encode_whole(["".join(map(self.led, pieces))])[0], np.uint32)
            lows = np.flatnonzero(self.edges[ids])
            highs = np.append(lows[1:], len(ids))
        else:
            plain = [p for p in pieces if p.isalpha() and p.islower() and is_normalized("NFC", p)]
            if len(plain) < len(pieces):
                other = [p for p in pieces if not (p.isalpha() and p.islower() and is_normalized("NFC", p))]
                coded = dict(zip(plain, self.encode_pieces(plain))) | dict(zip(other, self.encode_whole(other)))
                return [coded[p] for p in pieces]
            ids = np.array(self.plain.encode_batch_fast([" ".join(pieces)])[0].ids, np.uint32)
            highs = np.flatnonzero(self.edges[ids]) + 1
            lows = np.append(0, highs[:-1])
        if len(lows) != len(pieces):
            return self.encode_whole(list(map(self.led, pieces)))
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip((4 * lows).tolist(), (4 * highs).tolist())]

    def led(self, piece: str) -> str:
        """A piece with the space that stands before it, where spaces count."""
        return piece if piece[0] == "\n" else self.mode + piece

    def split(self, text: str) -> list[str] | None:
        """The text's first piece and those after it, or None if it has to be encoded whole."""
        if any(s in text for s in self.special):
            return None
        if not self.mode:
            return None if any(s in text for s in CONTROLS) else [BETWEEN, *text.split()]
        # Apart from single spaces and line feeds between words, white space changes the pieces.
        if "  " in text or " \n" in text or "\n\n" in text or "\n " in text or text[-1:].isspace() \
                or not text.replace("\n", "").isprintable():
            return None
        return text.replace("\n", " \n").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the library gives them for the whole text."""
        if self.mode is None:
            return self.encode_whole(texts)
        known, tails, folds = self.known, self.tails, not self.mode
        out: list = [None] * len(texts)
        whole, fresh, waiting = [], {}, []
        for i, text in enumerate(texts):
            parts = self.split(text)
            if parts is None:
                whole.append(i)
                continue
            head = "" if folds else parts[0]
            parts[0] = BETWEEN
            ids, late = list(map(known.get, parts)), []
            for k in [k for k, x in enumerate(ids) if x is None]:
                part = parts[k]
                # Closing marks after a letter or digit are a piece of their own.
                body, tail = part.rstrip(CLOSING), b""
                if len(body) < len(part):
                    if body and body[-1].isalnum():
                        marks = part[len(body):]
                        tail = tails.get(marks)
                        if tail is None:
                            tail = tails[marks] = self.encode_whole([marks])[0]
                    else:
                        body = part
                # The vocabulary of words is lower-case.
                if folds and body.isascii():
                    body = body.lower()
                got = known.get(body)
                if got is None:
                    late.append((k, fresh.setdefault(body, len(fresh)), tail))
                    ids[k] = b""
                else:
                    ids[k] = got = got + tail
                    if len(known) < self.remembered:
                        known[part] = got
            waiting.append((i, head, ids, late))
        coded = self.encode_pieces(list(fresh))
        for (i, _, ids, late), head in zip(waiting, self.encode_whole([w[1] for w in waiting])):
            for k, n, tail in late:
                ids[k] = coded[n] + tail
            out[i] = head + b"".join(ids)
        if len(known) < self.remembered:
            known.update(zip(fresh, coded))
        if whole:
            for i, ids in zip(whole, self.encode_whole([texts[i] for i in whole])):
                out[i] = ids
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return TextEncoder(path)


STRING_CACHES.append(encoder)

