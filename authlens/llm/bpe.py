"""Byte-pair encoding of a corpus in which each distinct word is encoded once.

Documents are read in blocks of about 32 MB.  A block's distinct words go to
the task that owns them, which encodes each word a single time and sends its
ids back to every block that uses it; there the ids are put in the order of
the words.  Between the stages travel the distinct words of each block and, in
place of the texts, each word's place in its block's word list.

Words here are what stands between ASCII white space, and the tokenizer itself
cuts them further.  That gives the ids of the whole text when the tokenizer
never joins characters across white space (``check_tokenizer``).
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrow_text import BETWEEN_SPACES_CASED, chunks, encode_words, group_bounds, only, prepare_session, split_words

BLOCK_BYTES = 32 << 20
#: Encoded words that are sorted by block and packed together.
ANSWER_ROWS = 100_000
_EXACT_TEXT = "Łoś's 12x <|endoftext|> é  áb, don't\n\t ΣΑΣ. x"


def default_tokenizer() -> str:
    """The word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON with truncation and padding off."""
    with open(path, encoding="utf-8") as file:
        return json.dumps(json.load(file) | {"truncation": None, "padding": None})


def check_tokenizer(definition: str) -> None:
    """Raise when encoding word by word would differ from encoding a whole text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    whole = tokenizer.encode(_EXACT_TEXT, add_special_tokens=False).ids
    parts = [i for w in _EXACT_TEXT.split() for i in tokenizer.encode(w, add_special_tokens=False).ids]
    if whole != parts:
        raise ValueError("this tokenizer encodes white space; words cannot be encoded one by one")


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32, compressed byte by byte: the upper bytes are mostly zero."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _block(rows: list[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray, pa.Array]:
    """(block id, word offsets, places, distinct words) of some rows; the id is a hash of their words."""
    offsets, places, lists = [np.zeros(1, np.int64)], [], []
    for part in chunks(iter(rows)):
        bounds, words = split_words(part.column("text"), BETWEEN_SPACES_CASED)
        codes, distinct = encode_words(words)
        offsets.append(bounds[1:] + offsets[-1][-1])
        places.append(codes.astype(np.int32) + sum(map(len, lists)))
        lists.append(distinct)
    common, distinct = encode_words(pa.concat_arrays(lists))
    places = common[np.concatenate(places)] if len(common) else np.zeros(0, np.int32)
    digest = hashlib.blake2b(np.ascontiguousarray(places), digest_size=8)
    for buffer in distinct.buffers()[1:]:
        digest.update(buffer or b"")
    return int.from_bytes(digest.digest(), "little", signed=True), np.concatenate(offsets), places, distinct


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Rows with about ``BLOCK_BYTES`` of text, the same ones however the rows are dealt into batches."""
    waiting, size = [], 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        start = 0
        while start < batch.num_rows:
            total = size + np.cumsum(sizes[start:], dtype=np.int64)
            end = start + min(len(total), int(np.searchsorted(total, BLOCK_BYTES)) + 1)
            waiting.append(batch.slice(start, end - start))
            size, start = int(total[end - start - 1]), end
            if size >= BLOCK_BYTES:
                yield waiting
                waiting, size = [], 0
                pa.default_memory_pool().release_unused()
    if waiting:
        yield waiting
    del waiting
    pa.default_memory_pool().release_unused()


def _distinct_words(batches):
    for rows in _blocks(batches):
        block, _, _, distinct = _block(rows)
        order = pc.sort_indices(distinct)  # neighbours share beginnings, which compresses well
        for start in range(0, len(order), 50_000):
            part = order.slice(start, 50_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), block), pa.int64()), part.cast(pa.int32()),
                 distinct.take(part).cast(pa.string())], ["block", "place", "word"])


def _packed_documents(batches):
    for rows in _blocks(batches):
        block, offsets, places, _ = _block(rows)
        packed = [_pack(places[a:b]) for a, b in zip(offsets, offsets[1:])]
        names = pa.concat_arrays([r.column("doc_id") for r in rows])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(packed), block), pa.int64()), names, pa.array(packed, pa.binary())],
                                         ["block", "doc_id", "places"])


def _by_block(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]) -> pa.RecordBatch:
    """One row per block with the places of its words, their numbers of ids, and the ids."""
    block, place = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
    ids = [r[3][i] for r in rows for i in r[2].tolist()]
    order = np.argsort(block, kind="stable")
    columns: list[list] = [[], [], [], []]
    for start, end in group_bounds(block[order]):
        own = order[start:end]
        words = [ids[i] for i in own.tolist()]
        for column, value in zip(columns, (int(block[own[0]]), _pack(place[own]), _pack(np.array([len(w) for w in words])), _pack(np.concatenate(words)))):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      ["block", "place", "size", "ids"])


def _ids_in_order(documents: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of one block's words into the order of its documents' words."""
    place, size, ids = (np.concatenate([np.zeros(0, np.int64), *(_unpack(x) for x in words.column(c).to_pylist())]) for c in ("place", "size", "ids"))
    first, count = (np.zeros(int(place.max()) + 1 if len(place) else 0, np.int64) for _ in range(2))
    first[place], count[place] = np.cumsum(size) - size, size
    ids, result = ids.astype("<u4"), []
    del words, size
    for packed in documents.column("places"):
        places = _unpack(packed.as_py())
        if len(places) and places.max() >= len(first):
            raise RuntimeError("the documents changed their order between two reads; store them first")
        n = count[places]
        result.append(ids[np.repeat(first[places] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes())
    ordered = pa.table({"doc_id": documents.column("doc_id"), "ids": pa.array(result, pa.binary())})
    del documents, result
    pa.default_memory_pool().release_unused()
    return ordered


def encode_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``: each whole text's token ids as little-endian unsigned 32-bit integers.

    Null, empty and blank texts have no ids.  Repeated rows come back as often
    as they came, further columns are ignored.  ``documents`` is read twice
    and must give its rows in the same order, as a stored table does.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    definition = _read_tokenizer(tokenizer_path or default_tokenizer())
    check_tokenizer(definition)
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        last, last_ids, waiting = None, None, []
        for batch in batches:
            places, distinct = encode_words(batch.column("word"))
            words = distinct.to_pylist()
            new = words[1:] if words and words[0] == last else words
            ids = [np.array(e.ids, np.int64) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            ids = [last_ids, *ids] if len(new) < len(words) else ids
            if words:
                last, last_ids = words[-1], ids[-1]
                waiting.append((batch.column("block").to_numpy(), batch.column("place").to_numpy(), places, ids))
            if sum(len(w[0]) for w in waiting) >= ANSWER_ROWS:
                yield _by_block(waiting)
                waiting = []
        if waiting:
            yield _by_block(waiting)

    texts = only(documents, "doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    words = (texts.mapInArrow(_distinct_words, "block long, place int, word string")
             .repartition("word").sortWithinPartitions("word")
             .mapInArrow(encode, "block long, place binary, size binary, ids binary"))
    packed = texts.mapInArrow(_packed_documents, f"block long, doc_id {kind}, places binary")
    return packed.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        _ids_in_order, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``encoded`` with ``text``: the pieces of its ``ids``, looked up in the vocabulary's table of pieces.

    The table has one row per id of the vocabulary and goes to every executor.
    Empty and null ``ids`` give an empty text.
    """
    spark = encoded.sparkSession
    prepare_session(spark)
    shared = spark.sparkContext.broadcast(_read_tokenizer(tokenizer_path or default_tokenizer()))

    def decode(batches):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        pieces = [tokenizer.id_to_token(i) or "" for i in range(size)]
        if tokenizer.decoder is None:
            del tokenizer

            def join(ids):
                return " ".join(map(pieces.__getitem__, ids))
        else:
            def join(ids):
                return tokenizer.decoder.decode([pieces[i] for i in ids])
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [join(np.frombuffer(x or b"", "<u4").tolist()) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    frame = encoded.drop("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)
    return frame.mapInArrow(decode, f"{fields}, text string")


def with_digests(encoded: DataFrame, *columns: str) -> DataFrame:
    """Number of ids and SHA-256 digests of ids and decoded text, to compare encodings; ``columns`` are kept too."""
    return encoded.select(
        "doc_id", *columns, F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
