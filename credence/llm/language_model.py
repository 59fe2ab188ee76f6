"""Score texts with a language model trained on the corpus itself.

A text is its words (A-Z in lower case) and one end mark. Its chance is worked
out in two steps:

1. Bits: hashed-context predictors tell the bits of every word from those before
   them, up to the whole word so far, by how often training texts have them.
   Their log odds are combined by weights that depend on how well the contexts
   are known, and a last stage corrects the result by what came of such chances
   before (see ``spelling_bits``).
2. The text so far: tokens already seen come again. Several strengths of this
   effect run side by side, and each is trusted as far as it has predicted the
   text up to there.

Texts come in kinds (languages, styles) found by clustering their bytes. A
text's chance is that of its kind times that of the text within the kind.

Every part of the corpus is scored with the counts of its own words only, so
no task holds the whole vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm import spelling_bits
from credence.llm.text import slices, split_words
from credence.session import materialize, run_folder

END = "\n"  # No word holds a line feed.
STRENGTHS = (10.0, 50.0, 250.0, 1250.0)
BLOCK = 1 << 13
KINDS = 12
BINS = 64
PART_BYTES = 32 << 20  # Of text that is scored with one list of words.


def _tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Token numbers of all texts in a row, the distinct tokens (END is the last), and where each text begins."""
    words, offsets = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    encoded = words.dictionary_encode()
    distinct = pa.concat_arrays([encoded.dictionary.cast(pa.string()), pa.array([END])])
    tokens = np.insert(encoded.indices.to_numpy(), offsets[1:], len(distinct) - 1)
    return tokens, distinct, offsets + np.arange(len(offsets))


def byte_shares(texts: pa.Array) -> np.ndarray:
    """Share of each class of bytes in each text, a row per text."""
    texts = pc.ascii_lower(texts).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    # Lower-case letters have bins of their own, accents and signs share theirs.
    bins = np.where((data >= 96) & (data < 128), data - 96, 32 + data % 32).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.bincount(text * BINS + bins, minlength=len(texts) * BINS).reshape(-1, BINS)
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _kind_centres(docs: DataFrame) -> np.ndarray:
    """Centres of the kinds of text, clustered over the given texts."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = pa.FixedSizeListArray.from_arrays(pa.array(byte_shares(batch.column("text")).ravel()), BINS)
            yield pa.RecordBatch.from_arrays([rows.cast(pa.list_(pa.float64()))], ["shares"])

    rows = docs.select("text").where("text <> ''").mapInArrow(shares, "shares array<double>").select(array_to_vector("shares").alias("features"))
    rows = materialize(rows, run_folder(docs.sparkSession, "byte-shares"))
    if rows.isEmpty():
        return np.zeros((1, BINS))
    return np.array(KMeans(k=KINDS, seed=42, maxIter=10).fit(rows).clusterCenters())


def _with_kind(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``kind`` to ``id, text, held_out, file``, and ``part``: texts of one kind and file, at most about PART_BYTES."""
    sizes = docs.groupBy("file").agg(F.sum(F.octet_length("text")).alias("size"))
    salts = math.ceil((sizes.agg(F.max("size")).first()[0] or 1) / PART_BYTES)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            distance = (centres**2).sum(axis=1) - 2 * byte_shares(batch.column("text")) @ centres.T
            kind = distance.argmin(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kind)], [*batch.schema.names, "kind"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(place, f"{columns}, kind int").withColumn("part", F.xxhash64("file", "kind", F.pmod(F.xxhash64("id", "text"), F.lit(salts)))).drop("file")


def _seen_words(docs: DataFrame) -> DataFrame:
    """``part, kind, word, n``: the tokens of each part of the corpus, and how often its training texts have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            batch = batch.sort_by("part")
            for start, end in _runs(batch.column("part").to_numpy()):
                rows = batch.slice(start, end - start)
                part, kind = rows.column("part")[0].as_py(), rows.column("kind")[0].as_py()
                tokens, distinct, starts = _tokens(rows.column("text"))
                trains = ~rows.column("held_out").to_numpy(zero_copy_only=False)
                n = np.bincount(tokens, weights=np.repeat(trains, np.diff(starts)), minlength=len(distinct)).astype(np.int64)
                columns = [pa.array([part] * len(n), pa.int64()), pa.array([kind] * len(n), pa.int32()), distinct, pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "kind", "word", "n"])

    counted = docs.mapInArrow(count, "part long, kind int, word string, n long")
    return counted.groupBy("part", "kind", "word").agg(F.sum("n").alias("n"))


def _bit_counts(known: DataFrame) -> np.ndarray:
    """Zeros and ones that the training texts have after every context; their size is fixed by the number of slots."""
    shape = (len(spelling_bits.PREDICTORS), spelling_bits.SLOTS, 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shape, dtype=np.float32)
        for batch in batches:
            spelling_bits.count(seen, _spellings(batch), batch.column("kind_c").to_numpy())
        for number, table in enumerate(seen):
            blocks = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), BLOCK).cast(pa.list_(pa.float32()))
            at = np.arange(len(blocks), dtype=np.int32) + number * len(blocks)
            yield pa.RecordBatch.from_arrays([pa.array(at), blocks], ["block", "seen"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, dtype=np.float32)
        for batch in batches:
            total += batch.column("seen").flatten().to_numpy().reshape(-1, BLOCK).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total], pa.list_(pa.float32()))], ["block", "seen"])

    schema = "block int, seen array<float>"
    total = np.zeros((math.prod(shape) // BLOCK, BLOCK), dtype=np.float32)
    sums = known.mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).toArrow()
    for block, seen in zip(sums["block"].to_pylist(), sums["seen"]):
        total[block] = seen.values.to_numpy()
    return total.reshape(shape)


def _spellings(batch: pa.RecordBatch) -> spelling_bits.Spellings:
    return spelling_bits.Spellings(batch.column("word"), batch.column("kind").to_numpy())


def _learned(known: DataFrame, told) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the predictors and chances of the last stage, learned online in each partition of the vocabulary and combined."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = spelling_bits.Learner()
        for batch in batches:
            learner.read(_spellings(batch), batch.column("kind_c").to_numpy(), told.value)
        sums = learner.sums()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["at", "value"])

    sums = known.mapInArrow(learn, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return spelling_bits.combined(sums["value"].to_numpy()[np.argsort(sums["at"].to_numpy())])


def text_scores(tokens: np.ndarray, starts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """log10 chance of each text, given the chance of each distinct token before anything is read.

    With strength s, a token that came n times among the t so far has the
    chance (n + s * chance) / (t + s). Trusting each strength by its success
    so far makes the text's chance the mean of its chances under all.
    """
    lengths = np.diff(starts)
    text = np.repeat(np.arange(len(lengths)), lengths)
    so_far = np.arange(len(tokens)) - np.repeat(starts[:-1], lengths)
    key = text * len(chances) + tokens
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], np.diff(key[order]) != 0))
    earlier = np.empty(len(tokens), dtype=np.int64)
    earlier[order] = np.arange(len(tokens)) - np.maximum.accumulate(np.where(new, np.arange(len(tokens)), 0))
    chance = chances[tokens]
    totals = np.stack([np.add.reduceat(np.log10((earlier + s * chance) / (so_far + s)), starts[:-1]) for s in STRENGTHS])
    best = totals.max(axis=0)
    return best + np.log10(np.mean(10.0 ** (totals - best), axis=0))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of those texts for which ``held_out`` is false.

    Returns ``id_col, held_out, n_tokens, n_known`` (tokens the training texts
    have), ``train_tokens``, ``base_score`` (log10 chance under add-one
    frequencies), ``score`` (log10 chance under the model) and
    ``bits_per_byte`` (null for texts without bytes). A null text is empty:
    one end mark. With nothing to train on, every bit is as likely a one as a zero.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    docs = docs.select(F.col(id_col).alias("id"), text, held_out.alias("held_out"), F.input_file_name().alias("file"))
    docs = _with_kind(docs, _kind_centres(docs.where("not held_out")))
    seen_words = materialize(_seen_words(docs), run_folder(spark, "part-words"))
    by_kind = seen_words.groupBy("word", "kind").agg(F.sum("n").alias("kind_c"))
    overall = seen_words.groupBy("word").agg(F.sum("n").alias("c"))
    vocabulary = materialize(by_kind.join(overall, "word"), run_folder(spark, "vocabulary"))
    n, v = overall.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    # Every task fills whole tables of counts, so there are no more tasks than cores.
    known = vocabulary.where("kind_c > 0").select("word", "kind", "kind_c").coalesce(spark.sparkContext.defaultParallelism)
    seen = _bit_counts(known)
    weights, refined = _learned(known, spark.sparkContext.broadcast(spelling_bits.tables(seen, own=1)))
    told = spark.sparkContext.broadcast(spelling_bits.tables(seen, own=0))
    texts = dict(known.where(F.col("word") == END).select("kind", "kind_c").collect())
    chance_of = np.array([(texts.get(kind, 0) + 1) / (sum(texts.values()) + KINDS) for kind in range(KINDS)])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = 10.0 ** spelling_bits.log10_chances(_spellings(batch), told.value, weights, refined)
            columns = [batch.column("word"), batch.column("kind"), batch.column("c"), pa.array(np.maximum(chance, 1e-300))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "kind", "c", "chance"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, known_words = None, []
        for batch in slices(batches, "text", 2 << 20):
            parts = batch.column("part").to_numpy()
            for start, end in _runs(parts):
                rows = batch.slice(start, end - start)
                if parts[start] != part:
                    part, known_words = parts[start], []
                is_text = rows.column("is_text").to_numpy(zero_copy_only=False)
                if not is_text.all():
                    known_words.append(rows.filter(pa.array(~is_text)).select(["word", "c", "chance"]))
                    rows = rows.filter(pa.array(is_text))
                if rows.num_rows:
                    if len(known_words) > 1:
                        known_words = pa.Table.from_batches(known_words).combine_chunks().to_batches()
                    yield scored(rows, known_words[0])

    def scored(rows: pa.RecordBatch, words: pa.RecordBatch) -> pa.RecordBatch:
        tokens, distinct, starts = _tokens(rows.column("text"))
        at = pc.index_in(distinct, value_set=words.column("word")).to_numpy(zero_copy_only=False)
        c, chance = words.column("c").to_numpy()[at], words.column("chance").to_numpy()[at]
        base = np.add.reduceat(np.log10((c + 1) / (n + v + 1))[tokens], starts[:-1])
        n_known = np.add.reduceat((c > 0)[tokens].astype(np.int64), starts[:-1])
        score = text_scores(tokens, starts, chance) + np.log10(chance_of[rows.column("kind").to_numpy()])
        columns = [rows.column("id"), rows.column("held_out"), np.diff(starts), n_known, np.full(rows.num_rows, n), base, score]
        n_bytes = pc.binary_length(rows.column("text")).to_numpy().astype(np.float64)
        bits = pa.array(-score * np.log2(10) / np.maximum(n_bytes, 1), mask=n_bytes == 0)
        return pa.RecordBatch.from_arrays([*[c if isinstance(c, pa.Array) else pa.array(c) for c in columns], bits], names)

    names = ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    spelled = vocabulary.mapInArrow(spell, "word string, kind int, c long, chance double")
    words = seen_words.select("part", "kind", "word").join(spelled, ["word", "kind"]).withColumn("is_text", F.lit(False))
    rows = words.unionByName(docs.withColumn("is_text", F.lit(True)), allowMissingColumns=True)
    rows = rows.repartition("part").sortWithinPartitions("part", "is_text")
    id_type = docs.schema["id"].dataType.simpleString()
    result = rows.mapInArrow(score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    return result.withColumnRenamed("id", id_col)


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return list(zip(cuts, cuts[1:]))
