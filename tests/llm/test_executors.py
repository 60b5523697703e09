"""Test that the operators do not require the library to be installed on executors."""

import subprocess
import sys

from pyspark import cloudpickle

from claimforge.llm import (
    language,
    merges,
    multi_index,
    pretokenize,
    segments,
    shingles,
    tiles,
    token_counts,
    viterbi,
)


def test_task_helpers_unpickle_without_library_installed():
    helpers = [
        language.split_words,
        language.LanguageModel,
        viterbi.best_labels,
        merges.PairMerger,
    ]
    helpers += [
        multi_index.MultiIndex,
        pretokenize.Pretokenizer(),
        segments.cut_segments,
        segments.match_segments,
    ]
    helpers += [
        shingles.shingle_sets,
        shingles.signatures,
        tiles.screen_tiles,
        tiles.link_tiles,
    ]
    helpers += [token_counts.split_text]
    unpickle_script = "import pickle, sys; sys.modules['claimforge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(helpers),
        check=True,
    )
