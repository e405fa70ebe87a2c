"""Extract the main text of web pages, using a suffix array per host to detect boilerplate.

Pages are tokenized into block-start markers and words, each tagged with its host and template slot.
Sorting the suffixes of these token streams gives the number of pages across the host that contain
each long substring (`suffixes`). Blocks are then classified by how much of their text such repeats
cover (`layout`).

Semantic markup (<nav>, <article>, class="comments") is trusted. This handles hosts with too few
pages to compare, as well as reader comments, which never repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import null_to_empty, stored
from quayside.llm.layout import find_boilerplate_blocks
from quayside.llm.markup import ARTICLE, FURNITURE, Block, extract_blocks
from quayside.llm.suffixes import (
    Ngrams,
    back_references,
    distinct_ngrams,
    map_bundles,
    count_pages_per_ngram,
    shared_runs,
)
from quayside.llm.words import (
    coverage_mask,
    build_list_array,
    map_texts,
    splitmix64,
    offsets,
    hash_delimited_words,
)
from quayside.operators.lookup import lookup_join

HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

MARKUP_TYPE = pa.struct(
    {
        "slot": pa.int64(),
        "place": pa.int64(),
        "first": pa.int32(),
        "end": pa.int32(),
        "is_declared": pa.bool_(),
        "is_furniture": pa.bool_(),
        "is_headline": pa.bool_(),
        "link_share": pa.float32(),
    }
)
BUNDLES_SCHEMA = """
    pages array<struct<page_id: bigint, url: string, host: bigint, page: bigint, n_blocks: int>>,
    n_tokens bigint, blocks binary, texts binary, back binary"""
BLOCKS_SCHEMA = """host bigint, page bigint, at int, slot bigint, place bigint, first int, end int,
    is_declared boolean, is_headline boolean, link_share float,
    n_words bigint, n_repeated bigint, n_sitewide bigint"""


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for boilerplate detection.

    An n-gram of `min_tokens` tokens is a repeat if it occurs on `min_pages` distinct pages of a
    host, or on both pages of a two-page host. Inside the article, it must occur on at least
    `min_pages` + 1 pages and on at least `sitewide_share` of the host's pages.

    The other settings bound task memory and do not affect the result: `bundle_bytes` is the amount
    of HTML sorted at once, and `part_runs` is the number of n-grams merged at once.
    """

    min_tokens: int = 8
    min_pages: int = 3
    sitewide_share: float = 0.8
    bundle_bytes: int = 1 << 20
    part_runs: int = 1 << 19


def extract_text(
    pages: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Map each (page_id, url, html) row to (page_id, url, text), with one line of text per block.

    The text is empty if the html is null or has no article. Pages without a url are grouped under
    one host. Duplicate pages are counted once, but each gets the extracted text.
    """
    host = F.xxhash64(
        F.regexp_extract(F.lower(null_to_empty("url")), HOST_PATTERN, 1)
    ).alias("host")
    sources = pages.select("page_id", "url", host, F.col("html").alias("text"))
    bundles = map_texts(
        sources, partial(_build_bundle, rule), BUNDLES_SCHEMA, rule.bundle_bytes
    )
    bundles = stored(
        bundles.withColumn("bundle", F.monotonically_increasing_id()), "bundles"
    )
    bundle_pages = bundles.select(
        "bundle", F.posexplode("pages").alias("row", "member")
    )
    bundle_pages = bundle_pages.filter("member.n_blocks > 0").select(
        "bundle", "row", "member.*"
    )
    with_canonical = lookup_join(
        bundles,
        stored(_select_canonical_pages(bundle_pages), "originals"),
        "bundle",
        how="inner",
    )

    repeats = shared_runs(
        with_canonical.drop("pages"), partial(_extract_ngrams, rule), rule.part_runs
    )
    with_repeats = with_canonical.drop("pages", "texts").join(
        repeats.hint("merge"), "bundle", "left"
    )
    blocks = stored(
        map_bundles(
            with_repeats, partial(_compute_repeat_coverage, rule), BLOCKS_SCHEMA
        ),
        "blocks",
    )

    removals = (
        find_boilerplate_blocks(blocks)
        .groupBy("page")
        .agg(F.collect_list("at").alias("ats"))
    )
    removals = lookup_join(
        bundle_pages, stored(removals, "boilerplate"), "page", how="inner"
    ).groupBy("bundle")
    removals = stored(
        removals.agg(F.collect_list(F.struct("row", "ats")).alias("cuts")), "cuts"
    )
    schema = "page_id bigint, url string, text string"
    return map_bundles(
        lookup_join(bundles.drop("back"), removals, "bundle"),
        _extract_main_texts,
        schema,
    )


def _select_canonical_pages(bundle_pages: DataFrame) -> DataFrame:
    """Deduplicate pages and return each bundle's canonical rows with their host's page count."""
    canonical = bundle_pages.groupBy("host", "page").agg(
        F.min(F.struct("bundle", "row")).alias("first")
    )
    canonical = stored(canonical.select("host", "first.*"), "distinct-pages")
    page_counts = canonical.groupBy("host").agg(F.count("*").alias("host_pages"))
    canonical_rows = F.collect_list(F.struct("row", "host_pages")).alias("originals")
    return (
        lookup_join(canonical, page_counts, "host")
        .groupBy("bundle")
        .agg(canonical_rows)
    )


def _build_bundle(rule: BoilerplateRule, chunk: pa.RecordBatch) -> dict:
    """Pack a chunk of pages into one row with their blocks and suffix array back-references."""
    texts, markup, digests, block_counts = [], [], [], []
    for host, html in zip(chunk["host"].to_pylist(), chunk["text"].to_pylist()):
        page_blocks = extract_blocks(html)
        page_texts = [block.text for block in page_blocks]
        page_markup = list(map(_markup_features, page_blocks))
        content = "\n".join([f"{host} {hash(tuple(page_markup))}", *page_texts])
        digests.append(xxhash.xxh3_64_intdigest(content))
        block_counts.append(len(page_blocks))
        texts += page_texts
        markup += page_markup
    digests = np.array(digests, np.uint64).view(np.int64)
    pages = chunk.drop_columns("text").append_column("page", pa.array(digests))
    pages = pages.append_column("n_blocks", pa.array(block_counts))

    n_words = np.array([text.count(" ") + 1 for text in texts], np.int32)
    rows, texts = np.repeat(np.arange(len(chunk)), block_counts), pa.array(
        texts, pa.large_string()
    )
    blocks = pa.record_batch(
        {
            "row": rows,
            "host": chunk["host"].take(rows),
            "page": digests[rows],
            "at": np.arange(len(rows)) - offsets(block_counts)[rows],
            "n_words": n_words,
            **dict(zip(MARKUP_TYPE.names, pa.array(markup, MARKUP_TYPE).flatten())),
        }
    )
    back_refs = back_references(
        _hash_tokens(blocks, texts), _repeat_per_token(blocks, rows), rule.min_tokens
    )
    return {
        "pages": build_list_array([0, len(pages)], pages.to_struct_array()),
        "n_tokens": [len(back_refs)],
        "blocks": [_serialize_batch(blocks)],
        "texts": [_serialize_batch(pa.record_batch({"text": texts}))],
        "back": [_serialize_batch(pa.record_batch({"back": back_refs}))],
    }


def _markup_features(block: Block) -> tuple:
    holder = block.container.holder()
    flags = (block.zone == ARTICLE, block.zone == FURNITURE, block.is_headline)
    return (
        block.container.slot,
        holder.place,
        holder.first,
        holder.end,
        *flags,
        block.link_share,
    )


def _hash_tokens(blocks: pa.RecordBatch, texts: pa.Array) -> np.ndarray:
    """Hash each block's words, preceded by an empty token that marks the start of the block."""
    delimited = b"".join(
        b" %s " % text for text in texts.cast(pa.large_binary()).to_numpy(False)
    )
    salts = splitmix64(blocks["host"].to_numpy() + blocks["slot"].to_numpy())
    return hash_delimited_words(delimited.lower()) ^ _repeat_per_token(blocks, salts)


def _repeat_per_token(blocks: pa.RecordBatch, values: np.ndarray) -> np.ndarray:
    return np.repeat(values, blocks["n_words"].to_numpy() + 1)


def _host_page_counts(bundle: dict, blocks: pa.RecordBatch) -> np.ndarray:
    """Return the host's page count for each block, or 0 if the block's page is not canonical."""
    rows = blocks["row"].to_numpy()
    page_counts = np.zeros(rows[-1] + 1, np.int64)
    for canonical in bundle["originals"]:
        page_counts[canonical["row"]] = canonical["host_pages"]
    return page_counts[rows]


def _extract_ngrams(rule: BoilerplateRule, bundle: dict) -> Ngrams:
    blocks, texts, back_refs = (
        _deserialize_batch(bundle[name]) for name in ("blocks", "texts", "back")
    )
    pages = _repeat_per_token(
        blocks, np.where(_host_page_counts(bundle, blocks), blocks["row"], -1)
    )
    return distinct_ngrams(
        _hash_tokens(blocks, texts[0]), pages, back_refs[0].to_numpy(), rule.min_tokens
    )


def _compute_repeat_coverage(rule: BoilerplateRule, bundle: dict) -> dict:
    """Return candidate blocks with counts of words covered by any repeat and by sitewide repeats."""
    blocks = _deserialize_batch(bundle["blocks"])
    pages_per_ngram = count_pages_per_ngram(
        _deserialize_batch(bundle["back"])[0].to_numpy(), bundle["shared"]
    )
    bounds = offsets(blocks["n_words"].to_numpy() + 1)
    host_pages = _host_page_counts(bundle, blocks)

    def count_covered_words(min_pages: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(pages_per_ngram >= _repeat_per_token(blocks, min_pages))
        covered_cumsum = offsets(
            coverage_mask(len(pages_per_ngram), starts, starts + rule.min_tokens)
        )
        return covered_cumsum[bounds[1:]] - covered_cumsum[bounds[:-1] + 1]

    sitewide_threshold = np.maximum(
        rule.min_pages + 1, rule.sitewide_share * host_pages
    )
    is_candidate = (host_pages > 0) & ~np.array(blocks["is_furniture"])
    return {
        **dict(zip(blocks.column_names, blocks.filter(is_candidate).columns)),
        "n_repeated": count_covered_words(np.clip(host_pages, 2, rule.min_pages))[
            is_candidate
        ],
        "n_sitewide": count_covered_words(sitewide_threshold)[is_candidate],
    }


def _extract_main_texts(bundle: dict) -> dict:
    blocks = _deserialize_batch(bundle["blocks"])
    pages = bundle["pages"]
    bounds = offsets([page["n_blocks"] for page in pages])
    is_content = ~np.array(blocks["is_furniture"], bool)
    for removal in bundle["cuts"] or []:
        is_content[bounds[removal["row"]] + removal["ats"]] = False
    texts = _deserialize_batch(bundle["texts"])[0].filter(is_content).cast(pa.string())
    return {
        "page_id": pa.array([page["page_id"] for page in pages], pa.int64()),
        "url": pa.array([page["url"] for page in pages], pa.string()),
        "text": pc.binary_join(
            build_list_array(offsets(is_content)[bounds], texts), "\n"
        ),
    }


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize to compressed Arrow IPC, which is smaller than Spark's storage or shuffle format."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload, options=options).read_next_batch()
