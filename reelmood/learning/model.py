"""The immutable sentiment classifier model."""

from dataclasses import dataclass
from datetime import datetime

from reelmood.learning.term_table import TermTable


@dataclass(frozen=True, eq=False)
class Model(TermTable):
    """A linear classifier over L2-normalized TF-IDF vectors: an ``idf`` and a ``weight`` per term, and an intercept.

    ``model_id`` and ``saved_at`` are None until the model is saved.
    """

    intercept: float
    model_id: int | None = None
    saved_at: datetime | None = None
