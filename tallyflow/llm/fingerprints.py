"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

A text is represented as a set of terms (its lower-cased words) weighted by term frequency. Two fingerprints match
at any given sample with probability equal to the generalised Jaccard similarity of their texts: the sum of the
minimum weights divided by the sum of the maximum weights. All random numbers are derived from term hashes, so
fingerprints are comparable across runs and corpora, and no shuffle is needed.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, length, lit, sequence, when

from tallyflow.functions.columns import ColumnOrName, as_column
from tallyflow.llm.batches import map_texts
from tallyflow.llm.kernels.hashing import hash64
from tallyflow.llm.kernels.ragged import count_pairs, element_row_indices, split_words
from tallyflow.llm.kernels.weighted_sampling import weighted_minhash_signatures

DEFAULT_SAMPLES = 64
_DIGITS_PER_SAMPLE = 8


def with_fingerprints(
    docs: DataFrame,
    num_samples: int = DEFAULT_SAMPLES,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each document's full text, as `num_samples` samples of eight hex digits each.

    Null texts and texts with no words get an all-zero fingerprint, so they match only each other. Rows are
    processed independently, including duplicates. Other columns pass through, but an existing `output_col` is
    overwritten. Even a very long text is read in full by a single task. Empty input produces an empty result.
    """
    if num_samples < 1:
        raise ValueError("A fingerprint needs at least one sample")
    return docs.withColumn(
        output_col,
        map_texts(
            lambda texts: fingerprint_texts(texts, num_samples), "string", text_col
        ),
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null.

    This estimates the generalised Jaccard similarity with a standard error of at most `0.5 / sqrt(num_samples)`.
    """
    left, right = (as_column(column).cast("binary") for column in (left, right))
    starts = sequence(lit(1), length(left), lit(_DIGITS_PER_SAMPLE))
    sample_width = lit(_DIGITS_PER_SAMPLE)
    matches = F.filter(
        starts,
        lambda start: left.substr(start, sample_width)
        == right.substr(start, sample_width),
    )
    return when(right.isNotNull(), array_size(matches) * sample_width / length(left))


def fingerprint_texts(texts: pa.Array, num_samples: int) -> pa.Array:
    """Compute fingerprints for a batch of texts."""
    words, offsets = split_words(texts)
    encoded_words = words.dictionary_encode()
    terms = pc.utf8_lower(encoded_words.dictionary).dictionary_encode()
    rows, term_ids, weights = count_pairs(
        element_row_indices(offsets),
        terms.indices.take(encoded_words.indices).to_numpy(),
    )
    signatures = weighted_minhash_signatures(
        rows, term_ids, weights, hash64(terms.dictionary), (len(texts), num_samples)
    )
    return pa.array(
        [signature.tobytes().hex() for signature in signatures.astype(">u4")],
        pa.string(),
    )
