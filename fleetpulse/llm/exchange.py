"""Exchange clustering of words (Kneser and Ney, 1993) for the class bigram model of Brown et al. (1992)."""

import numpy as np

MAX_SWEEPS = 6


def cluster_by_exchange(bigrams: np.ndarray, classes: int, fixed: int) -> np.ndarray:
    """Assign a class to each word of a bigram count matrix. The first ``fixed`` words stay in singleton classes.

    Each remaining word in turn moves to the class that maximizes the training likelihood, until convergence or for
    at most ``MAX_SWEEPS`` sweeps.
    """
    assignments = np.append(
        np.arange(fixed), fixed + np.arange(len(bigrams) - fixed) % (classes - fixed)
    )
    class_bigrams = count_class_bigrams(bigrams, assignments, classes)
    transposed_bigrams = np.ascontiguousarray(bigrams.T)
    for _ in range(MAX_SWEEPS):
        previous_assignments = assignments.copy()
        for word in range(fixed, len(bigrams)):
            old_class = assignments[word]
            self_loops = bigrams[word, word]
            successors = np.bincount(assignments, bigrams[word], classes)
            predecessors = np.bincount(assignments, transposed_bigrams[word], classes)
            successors[old_class] -= self_loops
            predecessors[old_class] -= self_loops
            _add_word_counts(
                class_bigrams, old_class, -successors, -predecessors, -self_loops
            )
            assignments[word] = (
                fixed
                + _log_likelihood_gains(
                    class_bigrams, successors, predecessors, self_loops
                )[fixed:].argmax()
            )
            _add_word_counts(
                class_bigrams, assignments[word], successors, predecessors, self_loops
            )
        if np.array_equal(previous_assignments, assignments):
            break
    return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into a class bigram count matrix."""
    cell_indices = np.add.outer(assignments * classes, assignments)
    return np.bincount(cell_indices.ravel(), bigrams.ravel(), classes**2).reshape(
        classes, classes
    )


def _add_word_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[class_id] += successors
    class_bigrams[:, class_id] += predecessors
    class_bigrams[class_id, class_id] += self_loops


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the change in log likelihood from adding a currently unassigned word to each class."""
    baseline = _n_log_n(class_bigrams)
    class_totals = class_bigrams.sum(axis=1)
    deltas = (
        _n_log_n(class_bigrams + successors)
        - baseline
        + (_n_log_n(class_bigrams + predecessors[:, None]) - baseline).T
    )
    np.fill_diagonal(
        deltas,
        _n_log_n(class_bigrams.diagonal() + successors + predecessors + self_loops)
        - baseline.diagonal(),
    )
    class_totals += predecessors
    return deltas.sum(axis=1) - 2 * (
        _n_log_n(class_totals + successors.sum() + self_loops) - _n_log_n(class_totals)
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
