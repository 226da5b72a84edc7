"""Alternating least squares training that can resume from the last completed epoch."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, lit

from ratingspark.models.alternation import Sweep
from ratingspark.models.least_squares import LeastSquares
from ratingspark.models.model import RatingModel
from ratingspark.models.shards import Shards
from ratingspark.sources.store import Store

logger = logging.getLogger(__name__)


class ResumableTraining:
    """Warm-start training from the dot-product model ``start``, saving each epoch to ``store``.

    Each epoch solves for the user vectors from the movie vectors and then the reverse, so the movie
    vectors are the only state to persist. Movies missing from ``start`` are initialised to ones.
    """

    def __init__(self, store: Store, shards: Shards, start: RatingModel):
        self.store = store
        self.shards = shards
        self.start = start

    @property
    def n_finished(self) -> int:
        return self.store.notes.get("epoch", 0)

    def run_until(self, last_epoch: int) -> None:
        """Train and commit each epoch through ``last_epoch``, skipping those already saved."""
        for epoch in range(self.n_finished + 1, last_epoch + 1):
            movies = (
                self._sweep(epoch).next_movies().withColumnRenamed("id", "movie_id")
            )
            self.store.commit({f"movies_after_{epoch}": movies}, notes={"epoch": epoch})
            logger.info("Saved epoch %d in %s", epoch, self.store.path)

    def model(self) -> RatingModel:
        """Return the model as of the last completed epoch."""
        if not self.n_finished:
            return self.start
        movies = self._movies_after(self.n_finished)
        return replace(self._sweep(self.n_finished).model(), movies=movies)

    def _sweep(self, epoch: int) -> Sweep:
        movies = self._movies_after(epoch - 1).withColumnRenamed("movie_id", "id")
        return Sweep(
            self.shards, LeastSquares(self.start.rank), movies, self.start.rank
        )

    def _movies_after(self, epoch: int) -> DataFrame:
        if epoch > 0:
            return self.store.read(f"movies_after_{epoch}")
        rated_movies = self.shards.movie_ids.withColumnRenamed("id", "movie_id")
        vector = coalesce("vector", array_repeat(lit(1.0), self.start.rank))
        return rated_movies.join(self.start.movies, "movie_id", "left").withColumn(
            "vector", vector
        )
