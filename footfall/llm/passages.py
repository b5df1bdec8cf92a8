"""Detect exact and near-duplicate passages across documents using seed-chain-align.

1. Extract every short word k-mer as a seed. A join anchors each seed to the lowest-id document that
   contains it, so a passage in n documents produces n matches rather than n^2.
2. Chain the anchors in long regions shared by two documents, then fetch each chain's words and align them.
3. Compare every unmatched anchor, even an isolated one, with the earlier regions that contain its seed,
   until one matches or none remain. Identical source regions are deduplicated, those of a frequent seed are
   partitioned into tiles, and only those that share enough bigrams for a match are aligned. Tiles are
   processed in multiple passes to keep disk usage proportional to the input size.

After removal, no sequence of ``min_words`` consecutive input words remains in two documents.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.anchors import find_anchored_regions
from footfall.llm.chaining import (
    align,
    extend_anchors,
    find_collinear_chains,
    find_local_matches,
    lcs_length,
    split_at_gaps,
)
from footfall.llm.frames import (
    select_id_and_text,
    prepare_join_side,
    join_sparse,
    let,
    nest_row,
    deduplicate_by_key,
    prefilter_by_ids,
    unnest_with_text,
)
from footfall.llm.holders import SourceBigramIndex
from footfall.llm.screening import may_match
from footfall.llm.tasks import (
    to_binary_array,
    bytes_and_offsets,
    map_group_batches,
    map_rows,
    map_texts,
)
from footfall.llm.words import Words, run_start_mask, hash_words, hash_ngrams
from footfall.operators.lines import with_computed_columns
from footfall.storage.scratch import (
    checkpoint_with_metrics,
    checkpoint_and_cleanup,
    temporary_dir,
    materialize_and_cleanup,
)

_CHAIN = "doc_id long, source_id long, xs array<int>, ys array<int>"
_MATCH = "doc_id long, source_id long, start int, end int, source_start int, source_end int, matched int"
_CUTS = "doc_id long, cuts array<struct<start: int, end: int>>, removed_words long, source_ids array<long>"
_TILE = ["source_id", "row", "column"]
_SPACE = r"\x20\x09-\x0D"
# For chaining, a run of matching words gets an anchor at each end and at this interval in between.
_ANCHOR_STEP = 16
# Approximate number of source words per tile, and of query words compared against them.
_TILE_WORDS = 1_000_000
# Texts and tiles are shuffled in passes, each writing at most roughly this fraction of the input size to disk.
_PASS_SHARE = 0.6
_LEAST_PASS_BYTES = 16 * 1024 * 1024
_SOURCE_WORDS_AT_ONCE = 1000
# Up to this many anchors, aligning each one is faster than scoring them first.
_FEW_ANCHORS = 4


@dataclass(frozen=True)
class PassageSearch:
    """Search for passages of at least ``min_words`` words that match an earlier document.

    ``min_identity`` is the fraction of words that must match. ASCII case and whitespace differences are ignored.
    """

    min_words: int = 50
    min_identity: float = 0.8

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the longest exact run guaranteed in every passage, however its edits are distributed."""
        lengths = np.arange(self.min_words, 2 * self.min_words)
        matched = np.ceil(self.min_identity * lengths)
        return int(np.ceil(matched / (lengths - matched + 1)).min())

    def chains(
        self, doc_id: int, source_id: int, xs: list, ys: list, sizes: list
    ) -> Iterator[tuple]:
        """Yield anchor chains built from the runs of matching words between two documents.

        Periodic text produces one chain per period. Among chains whose anchors are already covered by
        better chains, only those that extend furthest past the covered range are kept.
        """
        anchors = [
            (x + step, y + step)
            for x, y, size in zip(xs, ys, sizes)
            for step in (
                *range(0, size - self.seed_words, _ANCHOR_STEP),
                size - self.seed_words,
            )
        ]
        segments = [
            (segment, segment[0][0], segment[-1][0] + self.seed_words)
            for chain in find_collinear_chains(anchors, reward=2 * self.min_words)
            for segment in split_at_gaps(chain, 2 * self.min_words)
        ]
        covered = bytearray(xs[-1] + sizes[-1])
        for sorted_by_end, ordered in enumerate(
            [segments, sorted(segments, key=lambda entry: -entry[2])]
        ):
            for segment, start, end in ordered:
                if not (
                    covered[end - 1]
                    if sorted_by_end
                    else all(covered[x] for x, _ in segment)
                ):
                    covered[start:end] = b"\1" * (end - start)
                    yield doc_id, source_id, [x for x, _ in segment], [
                        y for _, y in segment
                    ]

    def matches(
        self,
        doc_id: int,
        source_id: int,
        xs: list,
        ys: list,
        words: bytes,
        source: bytes,
    ) -> Iterator[tuple]:
        """Align a chain and yield its matches. Both word buffers start up to ``min_words`` before the first anchor."""
        x0 = max(xs[0] - self.min_words, 0)
        y0 = max(ys[0] - self.min_words, 0)
        chain = [(x - x0, y - y0) for x, y in zip(xs, ys)]
        for match in self._aligned(
            _unpack_word_codes(words), _unpack_word_codes(source), chain, x0, y0
        ):
            yield doc_id, source_id, *match

    def batch_matches(
        self, batch: pa.RecordBatch, tile_ids: np.ndarray
    ) -> Iterator[list]:
        """Yield :meth:`tile_matches` for a ``batch`` of complete tiles. ``tile_ids`` must ascend with its rows."""
        batch = batch.take(
            np.lexsort(
                (batch["offset"].to_numpy(), batch["doc_id"].to_numpy(), tile_ids)
            )
        )
        encoded, bounds = bytes_and_offsets(batch["coded"])
        is_query = batch["runs"].value_lengths().fill_null(0).to_numpy() > 0
        is_source = batch["holds"].to_numpy(zero_copy_only=False)
        is_query = may_match(
            Words(encoded.view(np.uint32), bounds // 4),
            tile_ids,
            is_query,
            is_source,
            self.seed_words,
            self.min_words,
        )
        selected = np.flatnonzero(
            is_query | (is_source & np.isin(tile_ids, tile_ids[is_query]))
        )
        base_columns = (
            batch[name].take(selected).to_numpy(False).tolist()
            for name in ("doc_id", "offset", "coded", "holds")
        )
        query_fields = zip(
            *(batch[name].filter(is_query).to_pylist() for name in ("runs", "cuts"))
        )
        rows = [
            (*row, *(next(query_fields) if has_query else ((), ())))
            for has_query, *row in zip(is_query[selected].tolist(), *base_columns)
        ]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(tile_ids[selected])), len(rows)]
        ):
            yield from self.tile_matches(rows[start:end])

    def tile_matches(self, rows: list[tuple]) -> Iterator[list]:
        """Match a tile's unmatched runs against its source regions and yield the results as columns."""
        unique_sources = {}
        for doc_id, offset, encoded, is_source, *_ in sorted(
            rows, key=lambda row: row[:2]
        ):
            if is_source:
                unique_sources.setdefault(encoded, (doc_id, offset, encoded))
        source_regions = list(unique_sources.values())
        index = SourceBigramIndex(
            list(unique_sources), self.seed_words, self.min_words, self.min_identity
        )
        matches = [
            match
            for doc_id, offset, encoded, _, runs, cuts in rows
            if runs
            for match in self._among_holders(
                index,
                source_regions,
                doc_id,
                offset,
                _unpack_word_codes(encoded),
                runs,
                cuts,
            )
        ]
        if matches:
            yield [list(column) for column in zip(*matches)]

    def _among_holders(
        self,
        index: SourceBigramIndex,
        source_regions: list,
        doc_id: int,
        offset: int,
        words: np.ndarray,
        runs: list,
        cuts: list,
    ) -> Iterator[tuple]:
        """Align each seed in ``runs`` with earlier sources that contain it until ``cuts`` or new matches cover it."""
        seed_len = self.seed_words
        window = 2 * self.min_words
        num_earlier = bisect_left(source_regions, (doc_id,))
        covered, spans = bytearray(len(words)), []
        for start, end in cuts:
            start, end = max(start - offset, 0), min(end - offset, len(words))
            covered[start:end] = b"\1" * (end - start)
        for start, end in runs:
            first = (
                spans.pop()[0]
                if spans and spans[-1][1] == start - offset
                else start - offset
            )
            spans.append((first, end - offset - seed_len + 1))
        for first, end in (
            (pos, min(pos + window, stop))
            for start, stop in spans
            for pos in range(start, stop, window)
        ):
            low = max(first - window, 0)
            target = slice(first, end + seed_len - 1)
            if 0 not in covered[target]:
                continue
            for source_idx, xs, ys in index.candidates(
                words[low : end + window], first - low, end - low, num_earlier
            ):
                source_id, y0, source = source_regions[source_idx]
                for start, stop, y, y_end, matched in self._covering(
                    words, _unpack_word_codes(source), low + xs, ys, covered
                ):
                    yield doc_id, source_id, offset + start, offset + stop, y0 + y, y0 + y_end, matched
                if 0 not in covered[target]:
                    break

    def _covering(
        self,
        words: np.ndarray,
        source: np.ndarray,
        xs: np.ndarray,
        source_positions: np.ndarray,
        covered: bytearray,
    ) -> Iterator[tuple]:
        """Yield matches between uncovered seeds ``xs`` and equal seeds at ``source_positions``, updating ``covered``."""
        seed_len = self.seed_words
        window = 2 * self.min_words
        covered_mask = np.frombuffer(covered, bool)
        for block in np.unique(source_positions // _SOURCE_WORDS_AT_ONCE):
            xs = xs[~covered_mask[xs[:, None] + np.arange(seed_len)].all(axis=1)]
            if not len(xs):
                return
            ys = source_positions[source_positions // _SOURCE_WORDS_AT_ONCE == block]
            x0 = max(int(xs[0]) - window, 0)
            y0 = max(int(ys[0]) - window, 0)
            query_words = words[x0 : xs[-1] + window]
            source_words = source[y0 : ys[-1] + window]
            if (
                lcs_length(query_words.tolist(), source_words.tolist())
                < self.min_identity * self.min_words
            ):
                continue
            seed_hits = (
                hash_ngrams(query_words, seed_len)[xs - x0, None]
                == hash_ngrams(source_words, seed_len)[ys - y0]
            )
            # Keep one anchor per run of consecutive matching seeds.
            seed_hits[1:, 1:] &= ~(
                seed_hits[:-1, :-1] & (np.diff(xs) == 1)[:, None] & (np.diff(ys) == 1)
            )
            i, j = np.nonzero(seed_hits)
            for anchor in self._best_first(
                query_words,
                source_words,
                xs[i] - x0,
                ys[j] - y0,
                covered_mask[x0 : x0 + len(query_words)],
            ):
                for match in self._aligned(query_words, source_words, [anchor], x0, y0):
                    covered_mask[match[0] : match[1]] = True
                    yield match

    def _best_first(
        self,
        words: np.ndarray,
        source: np.ndarray,
        xs: np.ndarray,
        ys: np.ndarray,
        covered: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the anchors to align. The caller updates ``covered`` between iterations.

        Periodic text has an anchor for every shift, so large sets of anchors are scored in bulk. Each is then
        yielded only if its best alignment spans at least ``min_words`` words and includes uncovered ones.
        """
        if len(xs) <= _FEW_ANCHORS:
            yield from zip(xs.tolist(), ys.tolist())
            return
        scores, starts, ends = extend_anchors(words, source, xs, ys)
        remaining = np.flatnonzero(ends - starts >= self.min_words)
        while True:
            uncovered = np.append(0, np.cumsum(~covered))
            gains = uncovered[ends] - uncovered[starts]
            remaining = remaining[gains[remaining] > 0]
            if not len(remaining):
                return
            best = remaining[np.argmax((gains + scores)[remaining])]
            remaining = remaining[remaining != best]
            yield int(xs[best]), int(ys[best])

    def _aligned(
        self, words: np.ndarray, source: np.ndarray, chain: list, x0: int, y0: int
    ) -> Iterator[tuple]:
        """Yield the passages along a chain. ``x0`` and ``y0`` are the document offsets of ``words`` and ``source``."""
        runs = list(align(words.tolist(), source.tolist(), chain))
        for start, end, source_start, source_end, matched in find_local_matches(
            runs, self.min_identity
        ):
            if end - start >= self.min_words:
                yield x0 + start, x0 + end, y0 + source_start, y0 + source_end, matched


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return ``(doc_id, source_id, start, end, source_start, source_end, matched)`` for each repeated passage.

    Positions are word offsets with exclusive ends, and the source always has a lower id. Repeats within
    a single document are ignored. Null and short texts have no passages. Rows are deduplicated by id,
    keeping the text that sorts last, and rows with a null id are skipped.
    """
    return _find_matches(
        deduplicate_by_key(select_id_and_text(docs), "doc_id", "text"), search
    )


def cut_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return ``(doc_id, text, n_passages, removed_words, source_ids)`` for each document.

    Passages found by :func:`find_repeated_passages` are removed from ``text``, and overlapping ones count as one.
    Texts without passages, including nulls, are returned unchanged. Other columns are ignored.
    """
    return _with_cuts(docs.select("doc_id", "text"), search).selectExpr(
        "row.doc_id",
        "coalesce(remainder, row.text) AS text",
        "bigint(coalesce(array_size(cuts), 0)) AS n_passages",
        "coalesce(removed_words, 0) AS removed_words",
        "coalesce(source_ids, array()) AS source_ids",
    )


def drop_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return ``docs`` with the texts from :func:`cut_repeated_passages`, dropping rows that removal leaves blank."""
    remaining_docs = _with_cuts(docs, search).filter(
        F.isnull("remainder") | F.col("remainder").rlike(f"[^{_SPACE}]")
    )
    return unnest_with_text(remaining_docs, F.col("remainder"))


def _with_cuts(docs: DataFrame, search: PassageSearch) -> DataFrame:
    docs = deduplicate_by_key(docs, "doc_id", "text")
    matches_by_doc = (
        _find_matches(select_id_and_text(docs), search)
        .groupBy("doc_id")
        .agg(
            *(
                F.collect_list(name).alias(name)
                for name in ("start", "end", "source_id")
            )
        )
    )
    rows = nest_row(docs).withColumn("doc_id", F.col("row.doc_id").cast("long"))
    joined = join_sparse(
        rows, map_rows(matches_by_doc, _merge_cut_ranges, _CUTS), ["doc_id"], "left"
    )
    return with_computed_columns(
        joined, remainder=_remove_word_ranges(F.col("row.text"), F.col("cuts"))
    )


def _merge_cut_ranges(
    doc_id: int, starts: list, ends: list, sources: list
) -> Iterator[tuple]:
    """Merge a document's overlapping or adjacent ranges of repeated words into sorted, disjoint ranges."""
    removed = np.zeros(max(ends), bool)
    for start, end in zip(starts, ends):
        removed[start:end] = True
    yield doc_id, list(
        batched(_true_run_bounds(removed).tolist(), 2)
    ), removed.sum(), sorted(set(sources))


def _remove_word_ranges(text: Column, cuts: Column) -> Column:
    """Remove the words in ``cuts`` and their trailing whitespace from ``text``. Return null if ``cuts`` is null."""

    def join_remaining_words(words: Column) -> Column:
        def text_after_cut(index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(cuts, index)["end"], F.lit(0))
            return F.array_join(F.slice(words, start + 1, end - start), "")

        between_cuts = F.array_join(
            F.transform(cuts, lambda cut, i: text_after_cut(i - 1, cut["start"])), ""
        )
        return F.concat(
            F.regexp_extract(text, f"^[{_SPACE}]*+", 0),
            between_cuts,
            text_after_cut(F.size(cuts) - 1, F.size(words)),
        )

    spaced_words = F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]++[{_SPACE}]*+"), 0)
    return F.when(cuts.isNotNull(), let(spaced_words, join_remaining_words))


def _find_matches(docs: DataFrame, search: PassageSearch) -> DataFrame:
    docs = docs.filter("doc_id IS NOT NULL")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pass_bytes = max(_PASS_SHARE * text_bytes, _LEAST_PASS_BYTES)
    with temporary_dir(docs.sparkSession) as texts_dir:
        with temporary_dir(docs.sparkSession) as regions_dir:
            regions = find_anchored_regions(
                docs,
                text_bytes,
                search.seed_words,
                2 * search.min_words,
                f"{regions_dir}/all",
            )
            start, end = _region_bounds(F.col("xs"), F.col("sizes"))
            long_regions = regions.filter("doc_id != source_id").filter(
                end - start >= search.min_words
            )
            matches = checkpoint_and_cleanup(
                _align(
                    docs,
                    checkpoint_and_cleanup(
                        map_rows(long_regions, search.chains, _CHAIN)
                    ),
                    search,
                )
            )
            texts = []
            num_passes = int(text_bytes // pass_bytes) + 1
            for part in range(num_passes):
                pass_inputs = (
                    df.filter(f"pmod(xxhash64(doc_id), {num_passes}) = {part}")
                    for df in (docs, regions, matches)
                )
                texts.append(
                    materialize_and_cleanup(
                        _annotate_texts(*pass_inputs, search), f"{texts_dir}/{part}"
                    )
                )
        tile_matches = _find_matches_in_tiles(
            reduce(DataFrame.union, texts), pass_bytes, search
        )
    # Realign tile matches: a tile contains only the words near a region, and a match may extend past them.
    endpoint_chains = tile_matches.selectExpr(
        "doc_id",
        "source_id",
        "array(start, end - 1) AS xs",
        "array(source_start, source_end - 1) AS ys",
    )
    extra_matches = tile_matches.union(_align(docs, endpoint_chains, search))
    extra_matches = extra_matches.groupBy("doc_id").agg(
        F.collect_set(F.array(*extra_matches.columns[1:])).alias("matches")
    )
    return matches.union(map_rows(extra_matches, _keep_longest_matches, _MATCH))


def _region_bounds(xs: Column, sizes: Column) -> tuple[Column, Column]:
    return F.element_at(xs, 1), F.element_at(xs, -1) + F.element_at(sizes, -1)


def _annotate_texts(
    docs: DataFrame, regions: DataFrame, matches: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return ``(doc_id, coded, marks)`` for each document that has anchored regions.

    ``marks`` has one entry per region: its surrounding word range, its unmatched ``runs`` and the overlapping ``cuts``.
    """

    def annotate_region(region: Column) -> Column:
        start, end = _region_bounds(region["xs"], region["sizes"])
        offset = F.greatest(start - search.min_words, F.lit(0))
        runs = F.zip_with(
            region["xs"], region["sizes"], lambda x, size: F.array(x, x + size)
        )

        def build_annotation(cuts: Column) -> Column:
            unmatched_runs = F.filter(
                runs,
                lambda run: ~F.exists(
                    cuts, lambda cut: (cut[0] <= run[0]) & (cut[1] >= run[1])
                ),
            )
            return F.struct(
                region["source_id"].alias("source_id"),
                offset.alias("offset"),
                (end + search.min_words - offset).alias("size"),
                F.when(F.col("doc_id") != region["source_id"], unmatched_runs)
                .otherwise(F.array())
                .alias("runs"),
                cuts.alias("cuts"),
            )

        return let(
            F.filter(
                F.coalesce("cuts", F.array()),
                lambda cut: (cut[0] < end) & (cut[1] > start),
            ),
            build_annotation,
        )

    cuts = matches.groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("cuts")
    )
    encoded_docs = map_texts(
        prefilter_by_ids(docs, regions, "doc_id"),
        _encode_words,
        "doc_id long, coded binary",
    )
    return (
        regions.groupBy("doc_id")
        .agg(F.collect_list(F.struct("source_id", "xs", "sizes")).alias("stretches"))
        .join(cuts.hint("merge"), "doc_id", "left")
        .join(encoded_docs.hint("merge"), "doc_id")
        .select(
            "doc_id", "coded", F.transform("stretches", annotate_region).alias("marks")
        )
    )


def _find_matches_in_tiles(
    texts: DataFrame, pass_bytes: float, search: PassageSearch
) -> DataFrame:
    """Find matches for the unmatched runs in annotated ``texts``, with about ``pass_bytes`` of tiles on disk at a time.

    More seeds recur by chance as the corpus grows, so tile data grows faster than the corpus and is sized up front.
    """
    size = F.col("size")
    query_size = F.when(F.size("runs") > 0, F.col("size"))
    num_rows, num_columns = (
        F.ceil(F.sum(word_count) / _TILE_WORDS) for word_count in (query_size, size)
    )
    replicated_words = num_rows * F.sum(size) + (num_columns - 1) * F.sum(query_size)
    grids = texts.select(F.inline("marks")).groupBy("source_id")
    grids = grids.agg(
        num_rows.alias("rows"),
        num_columns.alias("columns"),
        replicated_words.alias("words"),
    ).filter("rows > 0")
    grids, metrics = checkpoint_with_metrics(grids, words=F.sum("words"))
    num_passes = int(4 * (metrics["words"] or 0) // pass_bytes) + 1
    annotated_regions = (
        prefilter_by_ids(
            texts.select("doc_id", "coded", F.inline("marks")), grids, "source_id"
        )
        .join(
            prepare_join_side(grids.filter("columns > 1").drop("words")),
            "source_id",
            "left",
        )
        .fillna(1, ["rows", "columns"])
    )
    tiles_by_pass = (
        _tiles(annotated_regions, part, num_passes) for part in range(num_passes)
    )
    matches_by_pass = [
        checkpoint_and_cleanup(
            map_group_batches(tiles, _TILE, search.batch_matches, _MATCH)
        )
        for tiles in tiles_by_pass
    ]
    return reduce(DataFrame.union, matches_by_pass)


def _tiles(marked: DataFrame, part: int, parts: int) -> DataFrame:
    """Replicate regions and their context so each unmatched region shares a tile with all others of its source.

    Those include every region containing its seeds. Each source's tiles form a grid: a region acts as a source down one
    column and queries its unmatched ``runs`` across one row. Only tiles in hash bucket ``part`` of ``parts`` are returned.
    """
    row, column = (
        F.pmod(F.xxhash64("doc_id", "offset"), F.col(dimension))
        for dimension in ("rows", "columns")
    )
    # Replicate each region to every row of its column and, if it has unmatched runs, to the other columns of its row.
    num_replicas = F.col("rows") + F.when(
        F.size("runs") > 0, F.col("columns") - 1
    ).otherwise(0)
    is_source = F.col("place") < F.col("rows")
    query_column = (column + F.col("place") - F.col("rows") + 1) % F.col("columns")
    return (
        marked.withColumn("place", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumn("row", F.when(is_source, F.col("place")).otherwise(row))
        .withColumn("column", F.when(is_source, column).otherwise(query_column))
        .filter(F.pmod(F.xxhash64(*_TILE), F.lit(parts)) == part)
        .withColumn(
            "coded", F.col("coded").substr(4 * F.col("offset") + 1, 4 * F.col("size"))
        )
        .withColumns(
            {"holds": is_source, "runs": F.when(F.col("row") == row, F.col("runs"))}
        )
        .select(*_TILE, "doc_id", "offset", "coded", "holds", "runs", "cuts")
    )


def _keep_longest_matches(doc_id: int, matches: list) -> Iterator[tuple]:
    """Yield a document's matches longest first, skipping fully covered ones. Ties go to the lowest source id."""
    covered = np.zeros(max(match[2] for match in matches), bool)
    for source_id, start, end, *rest in sorted(
        matches, key=lambda match: (match[1] - match[2], match)
    ):
        if not covered[start:end].all():
            covered[start:end] = True
            yield doc_id, source_id, start, end, *rest


def _align(docs: DataFrame, chains: DataFrame, search: PassageSearch) -> DataFrame:
    # Fetch the words for both sides of every chain in one join, so each text is read and encoded once.
    sides = chains.selectExpr(
        "*", "stack(2, doc_id, xs, source_id, ys) AS (id, places)"
    )
    referenced_docs = prefilter_by_ids(docs, sides.selectExpr("id AS doc_id"), "doc_id")
    start = F.greatest(F.array_min("places") - search.min_words, F.lit(0))
    end = F.array_max("places") + search.seed_words + search.min_words
    chains_with_words = (
        sides.join(
            map_texts(referenced_docs, _encode_words, "id long, coded binary").hint(
                "merge"
            ),
            "id",
        )
        .withColumn("coded", F.col("coded").substr(4 * start + 1, 4 * (end - start)))
        .repartition("doc_id", "source_id")
        .groupBy(*chains.columns)
        .agg(
            F.max_by("coded", "id").alias("words"),
            F.min_by("coded", "id").alias("source"),
        )
    )
    return map_rows(chains_with_words, search.matches, _MATCH).distinct()


def _encode_words(batch: pa.RecordBatch) -> list:
    words = hash_words(batch["text"])
    return [
        batch["doc_id"],
        to_binary_array(words.values.astype(np.uint32), words.bounds),
    ]


def _unpack_word_codes(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, np.uint32)


def _find_seed_positions(seed: bytes, encoded: bytes) -> Iterator[int]:
    """Yield the word offset of each occurrence of ``seed`` in ``encoded``."""
    pos = -1
    while (pos := encoded.find(seed, pos + 1)) >= 0:
        if pos % 4 == 0:
            yield pos // 4


def _true_run_bounds(mask: np.ndarray) -> np.ndarray:
    """Return the alternating start and end indices of the runs of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))
