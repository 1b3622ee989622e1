"""Test SimHash against a reference implementation and pigeonring search against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from gaugeline.llm.pigeonring import (
    build_chain_masks,
    is_prefix_viable,
    find_near_pairs,
)
from gaugeline.llm.queries import near_duplicate_groups
from gaugeline.llm.simhash import drop_near_duplicates, simhash
from gaugeline.workspace import create_small_dataframe
from tests.llm.made_up import make_documents_df, generate_text


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "É b",
        "a b c d",
        "a\xa0b\x1cc d\x0be f",
        "x y z " * 25_000 + "w",
    ],
)
def test_simhash_matches_reference(text):
    assert simhash(text) % 2**64 == reference_simhash(text)


def test_near_duplicate_groups_match_brute_force(spark, sample_data, sample_documents):
    fingerprints = {
        doc_id: reference_simhash(doc["text"])
        for doc_id, doc in sample_documents.items()
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group), len(group))
        for doc_id, group in groups.items()
    ]
    assert sorted(near_duplicate_groups(spark, sample_data).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (1, 8), (2, 40), (4, 256)]
)
def test_finds_all_pairs_when_oversized_buckets_are_split(
    spark, no_broadcasts, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    noisy_bits = [63, *rng.sample(range(63), 17)]
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 5)))
        for _ in range(600)
    }
    fingerprints = sorted(
        value - 2**63 for value in cluster | {rng.getrandbits(64) for _ in range(100)}
    )

    pairs_df = find_near_pairs(
        create_small_dataframe(spark, list(zip(fingerprints)), "fingerprint bigint"),
        max_distance,
        max_bucket,
    )
    assert set(pairs_df.collect()) == {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= max_distance
    }


def test_chain_filter_prunes_candidates_that_pass_segment_matching(spark):
    chain_masks = F.lit(build_chain_masks(0, 5)[0]).cast("array<bigint>")
    seg3_bit = 1 << 30
    seg4_bit = 1 << 40
    seg5_bit = 1 << 60
    expected = {
        seg3_bit: True,
        seg3_bit | seg5_bit: True,
        7 * seg5_bit: True,
        3 * seg3_bit: False,
        seg3_bit | seg4_bit: False,
        1: False,
    }
    checks = [
        is_prefix_viable(F.lit(diff_bits).cast("bigint"), chain_masks, 2, 5)
        for diff_bits in expected
    ]
    assert list(spark.range(1).select(*checks).first()) == list(expected.values())


def test_drop_near_duplicates_keeps_one_row_per_group(spark, no_broadcasts):
    rng = random.Random(3)
    long_text, skewed_text, duplicate_text, null_id_text = (
        generate_text(rng, size) for size in (3000, 50, 50, 50)
    )
    rows = [
        (9, long_text),
        (4, long_text.upper()),
        (7, f"{long_text} more"),
        (None, long_text),
        *((100 + i, skewed_text) for i in range(600)),
    ]
    rows += [
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [(2, None), (3, " "), (4, "own")]
    docs_df = make_documents_df(spark, [(*row, "aa", "host") for row in rows])
    deduplicated = drop_near_duplicates(docs_df).select("doc_id", "text").collect()
    assert len(deduplicated) == 6
    assert set(deduplicated) == {
        (4, long_text.upper()),
        (100, skewed_text),
        (5, duplicate_text),
        (None, null_id_text),
        (2, None),
        (4, "own"),
    }
