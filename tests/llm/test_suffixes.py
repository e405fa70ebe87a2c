import random
from collections import defaultdict

import numpy as np
import pytest

from quayside.llm.suffixes import (
    POSITION_MASK,
    back_references,
    distinct_ngrams,
    count_pages_per_ngram,
    plan_merge_passes,
    shared_runs,
    suffix_array,
)
from quayside.llm.words import splitmix64
from quayside.session import create_small_df
from tests.llm.support import collect_by_id


def counts_by_merging(spark, bundles, length, part_runs):
    """Count the pages containing the n-gram at each position, given (tokens, pages) bundles."""
    backrefs = [back_references(tokens, pages, length) for tokens, pages in bundles]
    ngrams = [
        distinct_ngrams(splitmix64(t), p, refs, length)
        for (t, p), refs in zip(bundles, backrefs)
    ]
    bundles_df = create_small_df(
        spark, enumerate(map(len, backrefs)), "bundle bigint, n_tokens bigint"
    )
    shared_df = shared_runs(bundles_df, lambda row: ngrams[row["bundle"]], part_runs)
    shared = collect_by_id(shared_df, "shared", "bundle")
    return np.concatenate(
        [count_pages_per_ngram(refs, shared.get(n)) for n, refs in enumerate(backrefs)]
    )


def test_suffix_array_matches_brute_force():
    tokens = random.Random(0).choices(range(-1, 2), k=400)
    order, _ = suffix_array(np.array(tokens), 400)
    assert order.tolist() == sorted(range(400), key=lambda i: tokens[i:])


@pytest.mark.parametrize("pages_per_bundle", [1, 7, 60])
def test_page_counts_match_brute_force_for_any_bundle_size(spark, pages_per_bundle):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 4, 900)
    pages = np.sort(rng.integers(0, 60, 900))
    ngrams = {
        i: tuple(tokens[i : i + 5]) for i in range(896) if pages[i] == pages[i + 4]
    }
    pages_by_ngram = defaultdict(set)
    for i, ngram in ngrams.items():
        pages_by_ngram[ngram].add(pages[i])

    boundaries = np.searchsorted(pages, range(0, 60, pages_per_bundle))
    bundles = list(zip(np.split(tokens, boundaries), np.split(pages, boundaries)))
    actual = counts_by_merging(spark, bundles, 5, part_runs=100)
    assert actual.tolist() == [len(pages_by_ngram[ngrams.get(i)]) for i in range(900)]


def test_finds_shared_ngram_at_offset_beyond_position_mask(spark):
    long_page = np.arange(POSITION_MASK + 100)
    bundles = [
        (tokens, np.zeros(len(tokens), int))
        for tokens in (long_page, long_page[-50:-46])
    ]
    actual = counts_by_merging(spark, bundles, 4, part_runs=1 << 19)
    assert np.flatnonzero(actual > 1).tolist() == [len(long_page) - 50, len(long_page)]


@pytest.mark.parametrize("n_tokens", [0, 10**3, 10**7, 10**10, 10**13])
def test_merge_plan_bounds_partition_size_and_pass_count(n_tokens):
    n_partitions, n_passes = plan_merge_passes(
        n_tokens // 10**5, n_tokens, part_runs=1 << 19
    )
    assert n_tokens / n_partitions <= 1 << 19
    assert n_partitions % n_passes == 0 and n_passes <= 13
