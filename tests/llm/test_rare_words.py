"""The language model on texts whose every word is rare in all states."""

from __future__ import annotations

import numpy as np

from vitrine.llm.hidden_markov import CLASSES, STATES, expected_counts, log_likelihoods, next_model, start_model


def test_rare_words_in_a_row_leave_the_model_finite():
    model = start_model()
    model.emits[1:, :20] = 1e-7
    classes, lengths = np.arange(40) % 20, np.array([39, 1])
    sums = expected_counts(classes, lengths, model)
    assert np.isfinite(sums).all()
    assert np.isclose(sums[STATES * STATES:-1].sum(), 40, rtol=1e-4)
    assert np.isclose(sums[-1], log_likelihoods(classes, lengths, model).sum(), rtol=1e-4)
    assert np.isclose(sums[-1], 40 * np.log(1e-7), rtol=1e-4)
    assert next_model(sums).emits.shape == (STATES, CLASSES)
