"""Text cut into SentencePiece pieces with some merges left out, and put together again.

Pieces grow from single characters by merges, the best-scored first. A keyed hash decides for each candidate
merge at each place of a text whether it is skipped, so a word is cut anew wherever it occurs, and a seed always
gives a text the same pieces. All of them decode to the same text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.llm.words import mix, pieces, ranges, run_codes

DROPOUT = 0.1

_SIDE_BY_SIDE = 1 << 19
"""Characters of the words whose agendas are worked off side by side."""
_LONG_WORD = 512
"""Characters of a word from which on it has an agenda of its own."""
_PIECE_BYTES = 2 << 20
"""Text that a task encodes at once. Its characters and words take some 40 times as many bytes meanwhile."""
_NONE = np.iinfo(np.int32).max
_PAD = np.iinfo(np.int32).min


class MergeDropout:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model that falls back to bytes.

    Without dropout the ids are those of the library, but for the character U+2581: the library takes it for
    a space, while here it stays itself.
    """

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        texts: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        known: dict[str, int] = {}
        for number in range(library.get_piece_size()):
            piece = library.id_to_piece(number).replace("▁", " ")
            if library.is_byte(number):
                self.byte_ids[int(piece[1:-1], 16)] = number
                texts.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(number) or library.is_unknown(number) or library.is_unused(number):
                texts.append(b"")
            else:
                known[piece] = number
                texts.append(piece.encode())
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array([len(text) for text in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.characters = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, number in known.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = number
        merges = {
            known[piece[:cut]] << 32 | known[piece[cut:]]: (number, -library.get_score(number))
            for piece, number in known.items()
            for cut in range(1, len(piece))
            if piece[:cut] in known and piece[cut:] in known
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[pair][0] for pair in self.pairs.tolist()], np.int32)
        costs = np.array([merges[pair][1] for pair in self.pairs.tolist()])
        self.ranks = np.unique(costs, return_inverse=True)[1].astype(np.int32)
        self.threshold = np.uint64(min(int(dropout * (1 << 64)), (1 << 64) - 1))
        self.seed = seed

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each ``left`` with its ``right``; the rank is ``_NONE`` where they don't merge."""
        pair = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        fits = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(fits, self.ranks[at], _NONE), self.merged[at]

    def _skipped(self, keys: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """Whether words with these ``keys`` skip these ``merges``, each the new piece and its place in the word."""
        return mix(keys ^ merges) < self.threshold

    def segment(
        self, symbols: np.ndarray, sizes: np.ndarray, keys: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Merge the ``symbols`` of each row, a word of ``sizes`` characters, and return what is left of them.

        Each row of ``agenda`` holds the ranks of a word's candidate merges. In every step each word's best
        candidate is taken off, and either skipped, as a hash with the word's key decides, or carried out.
        Without ``keys`` none is skipped, and the rows and merges of every step are returned too.
        """
        steps = []
        agenda = np.full(symbols.shape, _NONE, np.int32)
        result = np.zeros(symbols.shape, np.int32)
        agenda[:, :-1], result[:, :-1] = self._candidates(symbols[:, :-1], symbols[:, 1:])
        done, done_sizes, row = symbols.copy(), sizes.copy(), np.arange(len(symbols))
        place = np.arange(symbols.shape[1])
        while len(row):
            best = agenda.argmin(axis=1)
            idle = agenda[np.arange(len(row)), best] == _NONE
            if idle.any():
                done[row[idle]], done_sizes[row[idle]] = symbols[idle], sizes[idle]
                row, sizes, best = row[~idle], sizes[~idle], best[~idle]
                keys = None if keys is None else keys[~idle]
                symbols, agenda, result = symbols[~idle], agenda[~idle], result[~idle]
            made = result[np.arange(len(row)), best]
            agenda[np.arange(len(row)), best] = _NONE
            merge = np.arange(len(row))
            merges = made.astype(np.uint64) << np.uint64(32) | best.astype(np.uint64)
            if keys is None:
                steps.append((row, merges))
            else:
                merge = merge[~self._skipped(keys, merges)]
            best, made = best[merge], made[merge]
            symbols[merge, best] = made
            source = np.minimum(place + (place > best[:, None]), len(place) - 1)
            for values in (symbols, agenda, result):
                values[merge] = values[merge[:, None], source]
            sizes[merge] -= 1
            last = sizes[merge] - 1
            agenda[merge, last] = _NONE
            after = best < last
            line, at = merge[after], best[after]
            agenda[line, at], result[line, at] = self._candidates(made[after], symbols[line, at + 1])
            before = best > 0
            line, at = merge[before], best[before] - 1
            agenda[line, at], result[line, at] = self._candidates(symbols[line, at], made[before])
        return done, done_sizes, steps

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and result of every pair of pieces that merges."""
        sides = zip((self.pairs >> 32).tolist(), (self.pairs & 0xFFFFFFFF).tolist(), strict=True)
        return dict(zip(sides, zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))

    def _segment_long(self, points: np.ndarray, key: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """What ``segment`` leaves of a single word, and the merges carried out, in a time that grows with its length.

        The agenda is a heap, and each piece knows where the ones beside it begin. A candidate is out of date
        once one of its pieces has become part of another. A merge is known by its new piece and the place of that
        piece's first character.
        """
        pieces = [*self.characters[points].tolist(), None]
        before, after = list(range(-1, len(points))), list(range(1, len(points) + 2))
        merges = self._merges
        pairs = enumerate(zip(pieces[:-2], pieces[1:-1], strict=True))
        agenda = [(merges[pair][0], at, *pair, merges[pair][1]) for at, pair in pairs if pair in merges]
        heapify(agenda)
        done = []
        while agenda:
            _, at, left, right, made = heappop(agenda)
            other = after[at]
            if pieces[at] != left or pieces[other] != right:
                continue
            merge = made << 32 | at
            if key is not None and self._skipped(key, np.array([merge], np.uint64))[0]:
                continue
            done.append(merge)
            pieces[at], pieces[other] = made, None
            after[at] = after[other]
            before[after[at]] = at
            for place in (before[at], at):
                pair = (pieces[place], pieces[after[place]]) if place >= 0 else None
                if pair in merges:
                    rank, result = merges[pair]
                    heappush(agenda, (rank, place, *pair, result))
        return np.array([piece for piece in pieces if piece is not None], np.int32), np.array(done, np.uint64)

    def _segment_words(
        self, points: np.ndarray, start: np.ndarray, size: np.ndarray, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Segment the words of ``size`` characters at ``start``: all pieces, where each word's begin, and how many it has.

        Without ``keys``, the words and merges of every step follow.
        """
        order = np.argsort(size, kind="stable")
        sizes, flat, steps, at = np.zeros(len(order), np.int64), [np.zeros(0, np.int32)], [], 0
        while at < len(order):
            if size[order[at]] > _LONG_WORD:
                row = order[at]
                own = points[start[row] : start[row] + size[row]]
                symbols, made = self._segment_long(own, None if keys is None else keys[row : row + 1])
                flat.append(symbols)
                sizes[row] = len(symbols)
                steps.append((np.full(len(made), row), made))
                at += 1
                continue
            width = 1 << int(size[order[at]] - 1).bit_length() if size[order[at]] > 16 else -(-int(size[order[at]]) // 4) * 4
            width = min(width, _LONG_WORD)
            rows = order[at : min(np.searchsorted(size[order], width, side="right"), at + max(1, _SIDE_BY_SIDE // width))]
            place = np.arange(width)
            inside = place < size[rows][:, None]
            symbols = self.characters[points[np.minimum(start[rows][:, None] + place, len(points) - 1)]]
            own_keys = None if keys is None else keys[rows]
            symbols, left, made = self.segment(np.where(inside, symbols, _PAD), size[rows], own_keys)
            sizes[rows] = left
            flat.append(symbols[place < left[:, None]])
            steps += [(rows[row], merges) for row, merges in made]
            at += len(rows)
        begins = np.zeros(len(order), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(flat), begins, sizes, steps

    def _changed(self, word: np.ndarray, keys: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Which occurrences, each of a ``word`` and with a key, skip any of the merges that make up the word."""
        rows, merges = (np.concatenate(side) for side in zip(*steps, strict=True))
        merges = merges[np.argsort(rows, kind="stable")]
        counts = np.bincount(rows, minlength=int(word.max()) + 1)
        begins, counts = (np.cumsum(counts) - counts)[word], counts[word]
        live, found, step = np.flatnonzero(counts), [np.zeros(0, np.int64)], 0
        while len(live):
            skipped = self._skipped(keys[live], merges[begins[live] + step])
            found.append(live[skipped])
            step += 1
            live = live[~skipped & (counts[live] > step)]
        return np.concatenate(found)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of all ``texts``, one text after the other, and where each text's begin and end.

        Words are cut before spaces, which no merge crosses. Each distinct word is segmented once
        without skips, and again for every occurrence that skips one of its merges.
        """
        points = np.frombuffer("".join(" " + text for text in texts if text).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) + 1 if text else 0 for text in texts])
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        space = points == 32
        cut = space & ~np.append(False, space[:-1])
        cut[np.append(0, ends[:-1])[np.diff(ends, prepend=0) > 0]] = True
        start = np.flatnonzero(cut)
        size = np.diff(start, append=len(points))
        first = np.searchsorted(start, np.append(0, ends))
        codes = run_codes(points.astype(np.uint64) + np.uint64(1), start, size)
        _, where, word = np.unique(codes, return_index=True, return_inverse=True)
        symbols, begins, sizes, steps = self._segment_words(points, start[where], size[where])
        begins, sizes = begins[word], sizes[word]
        if self.threshold:
            counts = np.diff(first)
            place = ranges(np.zeros(len(counts), np.int64), counts).astype(np.uint64)
            keys = mix(codes + np.repeat(run_codes(codes, first[:-1], counts), counts) + place, self.seed)
            changed = self._changed(word, keys, steps)
            more, own_begins, own_sizes, _ = self._segment_words(points, start[changed], size[changed], keys[changed])
            begins[changed], sizes[changed] = len(symbols) + own_begins, own_sizes
            symbols = np.concatenate([symbols, more])
        ids = symbols[ranges(begins, sizes)]
        return self._spell_unknown(ids, np.append(0, np.cumsum(sizes))[first])

    def _spell_unknown(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of their UTF-8 bytes in the place of characters without an id."""
        unknown = np.unique(ids[ids < 0])
        if not len(unknown):
            return ids, offsets
        spelled = [self.byte_ids[list(chr(-1 - one).encode())] for one in unknown.tolist()]
        lengths = np.array([len(one) for one in spelled])
        which = np.minimum(np.searchsorted(unknown, ids), len(unknown) - 1)
        counts = np.where(ids < 0, lengths[which], 1)
        places = np.append(0, np.cumsum(counts))
        longer = np.repeat(ids, counts)
        found = np.flatnonzero(ids < 0)
        longer[ranges(places[found], counts[found])] = np.concatenate(spelled)[
            ranges((np.cumsum(lengths) - lengths)[which[found]], counts[found])
        ]
        return longer, places[offsets]

    def decode(self, ids: np.ndarray) -> str:
        """The text behind ``ids``."""
        return self.data[ranges(self.starts[ids], self.lengths[ids])].tobytes().decode()[1:]


def encode_batches(encoder: MergeDropout, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``piece_ids`` and ``lossless`` to ``batches``, piece by piece."""
    for piece in pieces(batches, "text", _PIECE_BYTES):
        texts = [text or "" for text in piece.column("text").to_pylist()]
        ids, ends = encoder.encode(texts)
        same = [encoder.decode(ids[a:b]) == text for a, b, text in zip(ends[:-1], ends[1:], texts, strict=True)]
        added = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(same, pa.bool_())]
        yield pa.RecordBatch.from_arrays([*piece.columns, *added], [*piece.schema.names, "piece_ids", "lossless"])


def encode_texts(docs: DataFrame, model: bytes, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Add ``piece_ids`` to ``docs``, and ``lossless``: whether they decode to the text. A null text has no ids."""
    docs = docs.drop("piece_ids", "lossless")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encode_batches(MergeDropout(shared.value, dropout, seed), batches)

    schema = docs.selectExpr("*", "cast(null as array<int>) as piece_ids", "cast(null as boolean) as lossless")
    return docs.mapInArrow(encode, schema.limit(0).schema)


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text behind ``piece_ids``, to ``encoded``."""
    encoded = encoded.drop("decoded")
    columns = encoded.columns
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = MergeDropout(shared.value)
        for batch in batches:
            ids = batch.column("piece_ids")
            texts = [decoder.decode(own.values.to_numpy()) if own.is_valid else None for own in ids]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    schema = encoded.select(columns).selectExpr("*", "cast(null as string) as decoded").limit(0).schema
    return encoded.mapInArrow(decode, schema)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model ``piece_bpe_32k.model`` in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def segmented_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with a tenth of the merges left out, and whether they decode to its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, read_model()).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "lossless"
    )
