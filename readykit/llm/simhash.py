"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits.

Close fingerprints are found in the middle: each emits the variants reached by
flipping some of its bits, so that two fingerprints within the distance meet at a
common variant, and equal variants come together in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readykit.llm.common import release_worker_object, text_batches
from readykit.llm.components import connected_components
from readykit.session import cut_lineage

HASH_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's word shingles.

    Letters A-Z count as lower case.  Fewer words than a shingle make one shingle;
    no words give 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-size]]).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fp (the fingerprint as a signed long) of every document."""

    def hash_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_worker_object()
        for frame in text_batches(frames):
            found = np.array([fingerprint(t, shingle) for t in frame["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "fp": found})

    return docs.select("doc_id", "text").mapInPandas(hash_texts, "doc_id long, fp long")


def _masks(bits: list[tuple[int, ...]]) -> Column:
    """An array literal of longs with the given bits set."""
    values = np.array([sum(1 << i for i in group) for group in bits], dtype=np.uint64).view(np.int64)
    return F.lit(values)


def _with_company(nodes: DataFrame) -> DataFrame:
    """Fingerprints that can have another within 3 bits.

    Of up to 3 differing bits at most one falls into one of the two 32-bit halves,
    so that half equals the other fingerprint's or is one flip away.  This spares
    unique fingerprints the many variants of the full search.
    """
    halves = nodes.select("fp", F.explode(F.array(F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF).bitwiseOR(1 << 32))).alias("half"))
    held = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n"))
    flips = _masks([(), *((i,) for i in range(32))])
    tried = halves.select("fp", F.explode(flips).alias("flip"), "half").select("fp", "flip", F.col("half").bitwiseXOR(F.col("flip")).alias("half"))
    return tried.join(held, "half").where("flip != 0 or n > 1").select("fp").distinct()


def close_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links (fp, other) that connect all fingerprints within 3 bits of each other.

    nodes: distinct fp.  Each fingerprint emits its variants within one flip.  A
    distance of 3 needs one side to flip two bits: it is the side with an odd
    number of ones, as 3 flips change that, and of the 3 bits two lie in the same
    half, so only pairs within a half are flipped.  Fingerprints one flip from a
    common variant are within 2 bits of each other, and within 3 of one that is two
    flips away: all are linked to the smallest of the former, which keeps the links
    linear in a dense group.  At most 2,081 distinct fingerprints share a variant.
    """
    near = _masks([(), *((i,) for i in range(64))])
    pairs = _masks([p for half in (range(32), range(32, 64)) for p in combinations(half, 2)])
    rivals = cut_lineage(_with_company(nodes))
    one = rivals.select("fp", F.explode(near).alias("flip")).select(F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"), "fp")
    two = rivals.where(F.bit_count("fp") % 2 == 1).select("fp", F.explode(pairs).alias("flip")).select(F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"), "fp")
    hubs = one.groupBy("variant").agg(F.min("fp").alias("other"))
    links = one.union(two).join(hubs, "variant").where("fp != other").select("fp", "other").distinct()
    return links.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= 3)


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of 3 or fewer bits.

    docs: doc_id, text.  Null and empty texts have fingerprint 0, which is linked
    like any other.  Returns one row per row of docs: doc_id, fingerprint (16 hex
    digits) and component_id, the smallest doc_id of the group.  Rows with a null
    doc_id keep their group; it names a document only if it has one with an id.
    """
    hashed = cut_lineage(fingerprints(docs, shingle))
    nodes = cut_lineage(hashed.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = connected_components(close_fingerprints(nodes.select("fp")))
    rooted = nodes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    # Groups of one fingerprint need no more; only the others meet by component.
    linked = cut_lineage(rooted.where("component is not null"))
    first = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(first, "component").select("fp", "component_id")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return hashed.join(named, "fp").select("doc_id", digits, "component_id")
