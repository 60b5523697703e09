r"""Pre-tokenization for byte-level BPE without a regular expression.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each character in a batch is mapped to a symbol based on its class and the pattern's lookahead. Each symbol defines
a transition function of a small state machine. Function composition is associative, so a parallel prefix scan
computes the state at every character at once (Hillis and Steele, "Data parallel algorithms", CACM 1986).
"""

from enum import IntEnum

import numpy as np
import pyarrow.compute as pc

from claimforge.llm.characters import build_code_point_table

# Control characters that Arrow treats as whitespace, although Unicode and the pattern do not.
SEPARATOR_CONTROLS = slice(0x1C, 0x20)
# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Symbol(IntEnum):
    """``LAST_*`` is whitespace before non-whitespace; ``QUOTE_n`` is an apostrophe before an n-letter contraction."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    LAST_WHITE = 4
    LAST_SPACE = 5
    QUOTE_1 = 6
    QUOTE_2 = 7


class State(IntEnum):
    """The type of the current piece. ``OWES_n`` is a contraction with n letters remaining."""

    CLOSED = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    WHITES = 4
    LEADING_SPACE = 5
    OWES_1 = 6
    OWES_2 = 7


START_STATE_BY_SYMBOL = {
    Symbol.OTHER: State.OTHERS,
    Symbol.LETTER: State.LETTERS,
    Symbol.NUMBER: State.NUMBERS,
    Symbol.WHITE: State.WHITES,
    Symbol.LAST_WHITE: State.CLOSED,
    Symbol.LAST_SPACE: State.LEADING_SPACE,
    Symbol.QUOTE_1: State.OWES_1,
    Symbol.QUOTE_2: State.OWES_2,
}


def advance_state(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the state after a character, and whether that character starts a new piece."""
    if symbol == Symbol.LETTER and state in (State.OWES_1, State.OWES_2):
        return (State.CLOSED if state == State.OWES_1 else State.OWES_1), False
    if symbol in (Symbol.LAST_WHITE, Symbol.LAST_SPACE):
        return START_STATE_BY_SYMBOL[symbol], True
    run_state = (
        State.OTHERS
        if symbol in (Symbol.QUOTE_1, Symbol.QUOTE_2)
        else START_STATE_BY_SYMBOL[symbol]
    )
    return (
        (run_state, False)
        if state in (run_state, State.LEADING_SPACE)
        else (START_STATE_BY_SYMBOL[symbol], True)
    )


class Pretokenizer:
    """Vectorized pre-tokenizer with lookup tables for character classes, state transitions and their compositions."""

    def __init__(self) -> None:
        is_whitespace = build_code_point_table(pc.utf8_is_space)
        is_whitespace[SEPARATOR_CONTROLS] = False
        class_masks = [
            build_code_point_table(pc.utf8_is_alpha),
            build_code_point_table(pc.utf8_is_numeric),
            is_whitespace,
        ]
        self.classes = np.select(
            class_masks, [Symbol.LETTER, Symbol.NUMBER, Symbol.WHITE], Symbol.OTHER
        ).astype(np.uint8)

        # The second half of the table handles the first character of a text, which ignores the previous state.
        transitions = [
            [advance_state(state, symbol) for state in State] for symbol in Symbol
        ]
        transitions += [
            [advance_state(State.CLOSED, symbol)] * len(State) for symbol in Symbol
        ]
        self.starts_piece = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        )

        symbol_functions = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(symbol_functions))
        for first in functions:
            functions += {
                _compose_transitions(first, second) for second in symbol_functions
            } - set(functions)
        function_ids = {function: index for index, function in enumerate(functions)}
        self.function_of = np.array(
            [function_ids[function] for function in symbol_functions], np.uint16
        )
        self.composed = np.array(
            [
                [function_ids[_compose_transitions(f, g)] for g in functions]
                for f in functions
            ],
            np.uint16,
        )
        self.is_constant = np.array([len(set(function)) == 1 for function in functions])
        self.constant_value = np.array(
            [function[0] for function in functions], np.uint8
        )

    def piece_starts(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the start offset of every piece of the texts concatenated in ``code_points``."""
        symbols = self._symbols(code_points, text_offsets)
        prefixes = self.function_of.take(symbols)
        stride = 1
        # A constant function is unaffected by earlier transitions, so the scan can stop once all prefixes are constant.
        while not self.is_constant.take(prefixes).all():
            prefixes[stride:] = self.composed.take(
                prefixes[:-stride] * len(self.composed) + prefixes[stride:]
            )
            stride *= 2
        previous_states = np.roll(self.constant_value.take(prefixes), 1)
        return np.flatnonzero(
            self.starts_piece.take(symbols * len(State) + previous_states)
        )

    def _symbols(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        symbols = self.classes.take(code_points)
        is_text_start = np.zeros(len(symbols) + 1, bool)
        is_text_start[text_offsets] = True

        is_whitespace = symbols == Symbol.WHITE.value
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        symbols[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "),
            Symbol.LAST_SPACE,
            Symbol.LAST_WHITE,
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction, start=1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            symbols[matches] = (
                Symbol.QUOTE_1 if len(contraction) == 1 else Symbol.QUOTE_2
            )

        symbols[is_text_start[:-1]] += len(Symbol)
        return symbols


def _compose_transitions(
    first: tuple[State, ...], second: tuple[State, ...]
) -> tuple[State, ...]:
    return tuple(second[state] for state in first)
