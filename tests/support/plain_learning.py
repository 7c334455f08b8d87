"""Dense, exact reference implementations of training and scoring, suitable for a few hundred documents."""

import re
from collections import Counter
from collections.abc import Callable, Collection

import numpy as np

from tests.support.tables import load


def terms(text: str, stop_words: Collection[str] = ()) -> list[str]:
    return [
        term for term in re.findall(r"\w\w+", text.lower()) if term not in stop_words
    ]


def stop_words(data_dir: str) -> set[str]:
    return {row["word"] for row in load(data_dir, "stop_words")}


def corpus(data_dir: str, split: str) -> list[tuple[str, str, str]]:
    """Return (path, label, text) for each file in the split, sorted by path."""
    return sorted(
        (file["path"], match[1], file["content"])
        for file in load(data_dir, "corpus_files")
        if (match := re.fullmatch(rf"{split}/(pos|neg)/[^./][^/]*\.txt", file["path"]))
    )


def load_latest_margin_fn(data_dir: str) -> Callable[[str], float]:
    """Return the margin function of the latest model in the data directory."""
    model = max(
        load(data_dir, "sentiment_models"),
        key=lambda row: (row["saved_at"], row["model_id"]),
    )
    vocabulary = {entry["term"]: entry for entry in model["terms"]}

    def compute_margin(text: str) -> float:
        tfidf = {
            term: count * vocabulary[term]["idf"]
            for term, count in Counter(terms(text)).items()
            if term in vocabulary
        }
        norm = np.linalg.norm(list(tfidf.values()))
        return model["intercept"] + sum(
            value / norm * vocabulary[term]["weight"] for term, value in tfidf.items()
        )

    return compute_margin


class ReferenceLinearSVC:
    """Linear SVM that minimises the squared hinge objective by running dual coordinate ascent to convergence."""

    def __init__(
        self,
        labelled_texts: list[tuple[str, str]],
        stop_words: Collection[str],
        c: float = 1.0,
    ):
        doc_freqs = Counter(
            term for _, text in labelled_texts for term in set(terms(text, stop_words))
        )
        self.idf = {
            term: np.log((1 + len(labelled_texts)) / (1 + count)) + 1
            for term, count in doc_freqs.items()
        }
        self.slots = {term: index for index, term in enumerate(["", *self.idf])}
        self.c = c
        self.examples = [
            (1 if label == "pos" else -1, *self.vector(text))
            for label, text in labelled_texts
        ]
        self.weights = np.zeros(len(self.slots))
        duals = np.zeros(len(labelled_texts))
        permute = np.random.default_rng(0).permutation
        max_step = 1.0
        while max_step > 1e-6:
            max_step = 0.0
            for i in permute(len(labelled_texts)):
                target, indices, values = self.examples[i]
                gradient = (
                    1 - target * (self.weights[indices] @ values) - duals[i] / (2 * c)
                )
                step = max(gradient / (values @ values + 1 / (2 * c)), -duals[i])
                duals[i] += step
                self.weights[indices] += step * target * values
                max_step = max(max_step, abs(step))

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        term_counts = Counter(term for term in terms(text) if term in self.idf)
        tfidf = np.array(
            [count * self.idf[term] for term, count in term_counts.items()]
        )
        return np.array([0, *map(self.slots.get, term_counts)]), np.array(
            [1, *(tfidf / np.linalg.norm(tfidf))]
        )

    def objective(self, weights: np.ndarray) -> float:
        slacks = (
            max(0, 1 - target * (weights[indices] @ values))
            for target, indices, values in self.examples
        )
        return weights @ weights / 2 + self.c * sum(slack**2 for slack in slacks)

    def excess(self, weights_by_term: dict[str, float]) -> float:
        """Return the relative optimality gap for the given weights. The intercept uses the key ``''``."""
        return (
            self.objective(np.array([weights_by_term[term] for term in self.slots]))
            / self.objective(self.weights)
            - 1
        )

    def predict(self, text: str) -> str:
        indices, values = self.vector(text)
        return "pos" if self.weights[indices] @ values > 0 else "neg"
