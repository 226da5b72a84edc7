"""Persisted co-watch counts, updated incrementally as new ratings arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, greatest, least

from ratingspark.cluster import materialise
from ratingspark.operators import cowatch
from ratingspark.operators.ranking import get_top_n_per_group
from ratingspark.operators.ratings import get_distinct_values
from ratingspark.sources.store import Append, Change, Store, Upsert

_CODE_PAIR_COLUMNS = ["seed", "partner"]
_SUM_COUNTS = {"n": "sum(n)"}


@dataclass(frozen=True)
class PairCounts:
    """Store-backed title pair counts for the ``movies`` catalogue.

    The store holds the ``titles`` with their codes, each user's ``viewings``, and the
    ``pair_counts``. By default every pair is counted once, in code order. If the store has
    ``seeds``, only the pairs of each seed with all of its partners are counted.
    """

    store: Store
    movies: DataFrame

    def follow(self, seeds: DataFrame) -> None:
        """Add titles to the store's ``seeds`` and backfill their counts from stored viewings."""
        store = self.store
        new_seeds = get_distinct_values(seeds, "title")
        if "seeds" in store:
            new_seeds = new_seeds.join(store.read("seeds"), "title", "left_anti")
            if new_seeds.isEmpty():
                return
        elif "viewings" in store:
            raise ValueError(f"{store.path} already counts all pairs")
        changes = {"seeds": Append(new_seeds)}
        if "viewings" in store:
            counts = cowatch.compute_count_deltas(
                None, store.read("viewings"), store.read("titles"), new_seeds
            )
            changes["pair_counts"] = Upsert(counts, _CODE_PAIR_COLUMNS, _SUM_COUNTS)
        store.commit(changes)

    def changes_for(
        self, ratings: DataFrame, report_as: str | None = None
    ) -> dict[str, Change]:
        """Build the changes to commit for new ratings, pairing only the affected users' viewings.

        If ``report_as`` is set, that table gets each updated pair's ``n_before`` and delta, ``n``.
        """
        store = self.store
        existing_codes = store.read("titles") if "titles" in store else None
        codes = cowatch.title_codes(self.movies, existing_codes)
        changes = {} if codes is existing_codes else {"titles": codes}

        old_viewings = None
        new_viewings = materialise(cowatch.viewings(ratings, self.movies, codes))
        if "viewings" in store:
            old_viewings = store.read(
                "viewings",
                matching=get_distinct_values(new_viewings, "user_id"),
                shuffle=False,
            )
        seeds, pair_mode = (
            (store.read("seeds"), "all") if "seeds" in store else (None, "ascending")
        )
        deltas = cowatch.compute_count_deltas(
            old_viewings, new_viewings, codes, seeds, pair_mode
        )
        if report_as:
            deltas = materialise(deltas)
            old_counts = (
                store.read("pair_counts")
                .withColumnRenamed("n", "n_before")
                .hint("merge")
            )
            changes[report_as] = deltas.join(
                old_counts, _CODE_PAIR_COLUMNS, "left"
            ).fillna(0, ["n_before"])
        return changes | {
            "viewings": Upsert(
                new_viewings, ["user_id", "code"], _SUM_COUNTS, by_key=True
            ),
            "pair_counts": Upsert(deltas, _CODE_PAIR_COLUMNS, _SUM_COUNTS),
        }

    def by_titles(self, table: str = "pair_counts") -> DataFrame:
        """Read a stored pair table, decoding its codes to titles with ``title_a <= title_b``."""
        decoded = self._with_titles(table)
        return decoded.select(
            least("seed_title", "title").alias("title_a"),
            greatest("seed_title", "title").alias("title_b"),
            *decoded.drop("seed_title", "title").columns,
        )

    def also_watched(self, n: int = 10) -> DataFrame:
        """Return the current top ``n`` co-watched titles for each of the store's ``seeds``."""
        counts = self._with_titles("pair_counts")
        top_pairs = get_top_n_per_group(counts, "seed_title", [desc("n"), "title"], n)
        return cowatch.add_percent_of_max(top_pairs)

    def _with_titles(self, table: str) -> DataFrame:
        return cowatch.decode_titles(self.store.read(table), self.store.read("titles"))
