"""Texts longer than one chain are labelled as if they were a single one."""

import numpy as np

from airlake.llm import language


def test_long_texts_equal_one_whole_chain():
    rng = np.random.default_rng(5)
    offsets = np.array([0, 1000, 1000, 1003, 1003 + language.CHAIN_WORDS, 2000])
    emission = rng.normal(size=(2000, 3))
    transitions = np.eye(3) * 1.5
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    whole, _ = language._forward_backward(emission, transitions, offsets[:-1][order], lengths[order])
    found = language._word_languages(emission, transitions, offsets)
    assert found.shape == whole.shape
    assert np.abs(found - whole).max() < 1e-4


def test_no_words_give_no_rows():
    assert language._word_languages(np.empty((0, 2)), np.zeros((2, 2)), np.array([0, 0, 0])).shape == (0, 2)
