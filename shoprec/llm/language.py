"""Language identification by compression.

Each language gets a raw-content zstandard dictionary cut from labelled texts.
A text is compressed with every dictionary; the language whose dictionary
makes it smallest wins, and a narrow margin to the runner-up rejects the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.words import struct_array, text_udf

UNDETERMINED = "und"
PIECE = 400  # characters that a sampled text lends to its language's dictionary
BLOCK = 4000  # bytes compressed at a time, so that the dictionary matters in every part of a long text
SHORT = 512
# Ends every dictionary and starts every short block: zstandard stores very
# short inputs as they are unless something in them is sure to compress.
FILLER = bytes(range(128, 256))
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class Dictionaries:
    """Raw dictionary content by language, most frequent language first."""

    content: dict[str, bytes]


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          dictionary_bytes: int = 1 << 17) -> Dictionaries:
    """Cut one dictionary per language from a bounded sample of labelled texts.

    The sample is bounded by ``dictionary_bytes`` per language: pieces of 400
    characters from texts drawn by a hash of ``key``.  Rows without text or
    language teach nothing; no labelled rows give no dictionaries.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")) \
        .filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return Dictionaries({})
    wanted = 3 * dictionary_bytes // PIECE
    share = F.create_map(*[F.lit(x) for lang_n in counts.items()
                           for x in (lang_n[0], min(1.0, wanted / lang_n[1]))])
    order = F.xxhash64(F.col("key"), F.lit("dictionary"))
    drawn = (rows.filter(F.pmod(order, F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
             .select("lang", order.alias("order"), F.lower(F.substring("text", 1, PIECE)).alias("piece")).collect())
    drawn.sort(key=lambda r: (r["order"], r["piece"]))
    content = {}
    for name in sorted(counts, key=lambda k: (-counts[k], k)):
        joined = "\n".join(r["piece"] for r in drawn if r["lang"] == name).encode()
        content[name] = joined[:dictionary_bytes] + FILLER
    return Dictionaries(content)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=19, chain_log=17, hash_log=17, min_match=4, search_log=4,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=params)


def compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    size = 0
    for at in range(0, len(data), BLOCK):
        block = data[at:at + BLOCK]
        size += len(compressor.compress(FILLER + block if len(block) < SHORT else block))
    return size


def identify(text: Column, dictionaries: Dictionaries, min_margin: float = 0.005) -> Column:
    """struct(lang, score, accepted) for each whole text.

    ``score`` is the share by which the best dictionary beats the second best
    (1 with a single language).  ``accepted`` is false when that margin is
    below ``min_margin``.  A text that is null or has no letter is ``und``,
    scores 0 and is not accepted; so is every text if nothing was learned.
    On equal sizes the language with more labelled texts wins.
    """
    names = list(dictionaries.content)
    shared = None if not names else list(dictionaries.content.values())
    ready: list[zstandard.ZstdCompressor] = []

    def classify(texts: pa.Array) -> pa.Array:
        if shared and not ready:
            ready.extend(_compressor(c) for c in shared)
        langs, scores = [], []
        for value in texts.to_pylist():
            if not ready or value is None or not _LETTER.search(value):
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            data = value.lower().encode()
            sizes = np.array([compressed_size(c, data) for c in ready])
            best = int(sizes.argmin())
            others = np.delete(sizes, best)
            langs.append(names[best])
            scores.append(float(1 - sizes[best] / others.min()) if len(others) else 1.0)
        accepted = [lang != UNDETERMINED and score >= min_margin
                    for lang, score in zip(langs, scores, strict=True)]
        return struct_array(lang=pa.array(langs, pa.string()), score=pa.array(scores, pa.float64()),
                            accepted=pa.array(accepted, pa.bool_()))

    return text_udf(classify, "lang string, score double, accepted boolean")(text)
