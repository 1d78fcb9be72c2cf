"""A weighted finite-state grammar for detecting toxic clauses.

Tokens are first mapped to word classes. Five transducers then rewrite or weight that sequence: two
detect insults and threats, one weights a clause by its target, and two discount negation and
reported speech. They are composed into one transducer that scans the text in a single pass.

Weights multiply along the cascade. A clause's score is the sum of its match weights times the
weight of its closing arc. "you are an idiot" scores 2, "you are not an idiot" 0.2, and "kill" 0.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import regex

# English words and punctuation by class. Any other word is either an insult or has class "word".
WORD_CLASSES = {
    "self": "i we myself",
    "you": "you your yours yourself yourselves",
    "other": "he she they him her them",
    "intent": "will shall gonna going should must deserve deserves go",
    "violence": "kill killed murder stab shoot strangle hang hanged beat punch hurt burn destroy",
    "intensifier": "such total complete utter absolute fucking damn",
    "not": "not no never nobody hardly cannot",
    "report": "said says wrote writes called calls claimed claims shouted told quoted",
    "quote": '" “ ” „ « »',
    "pause": ", ; :",
    "stop": ". ! ? but",
}

# Common English insults by weight. The lower-weighted terms also have harmless meanings.
INSULTS = {
    1.0: """asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron
            morons""",
    0.7: """clown disgusting dumb filth fool garbage pathetic scum stupid trash ugly vermin
            worthless""",
}

# Clause weight multipliers, by match kind and the highest-priority target in the clause.
TARGET_WEIGHTS = {
    "insulting": {None: 1.0, "self": 0.4, "other": 1.5, "you": 2.0},
    "threatening": {None: 0.1, "self": 0.1, "other": 1.0, "you": 1.5},
}
THREAT_WEIGHT = 2.0
INTENSIFIED_WEIGHT = 1.3
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.15

# Number of following words in the scope of an intent or negation word.
_SCOPE_WORDS = 4

_CLAUSE_ENDS = ("pause", "stop")
_TARGETS = (None, "self", "other", "you")

WORD_PATTERN = r"[\p{L}\p{M}]+"
_TOKEN_PATTERN = WORD_PATTERN + r'|[.!?,;:"“”„«»]'


class Arc(NamedTuple):
    state: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic finite-state transducer that emits one weighted symbol per input symbol.

    `arcs[state][symbol]` is the transition taken. States are numbered, and 0 is the start state.
    """

    arcs: list[dict[str, Arc]]

    @classmethod
    def from_rule(
        cls,
        transition: Callable[[Hashable, str], Arc],
        start_state: Hashable,
        alphabet: Iterable[str],
    ) -> "Transducer":
        """Build a transducer by evaluating a transition function on all reachable states."""
        alphabet = sorted(alphabet)
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                arc = transition(state, symbol)
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
                arcs[-1][symbol] = arc._replace(state=state_ids[arc.state])
        return cls(arcs)

    def outputs(self) -> set[str]:
        """Return the output alphabet."""
        return {
            arc.output for outgoing_arcs in self.arcs for arc in outgoing_arcs.values()
        }

    def then(self, other: "Transducer") -> "Transducer":
        """Compose this transducer with `other`, which consumes its output."""

        def composed_transition(states: tuple[int, int], symbol: str) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.from_rule(composed_transition, (0, 0), self.arcs[0])


def _insult_transition(is_stressed: bool, symbol: str) -> Arc:
    """Tag insults, boosting those that follow an intensifier or another insult."""
    if symbol == "insult":
        return Arc(True, "insulting", INTENSIFIED_WEIGHT if is_stressed else 1.0)
    return Arc(symbol == "intensifier", symbol)


def _threat_transition(reach: int, symbol: str) -> Arc:
    """Tag a violence word as a threat if it is in the scope of an intent word."""
    if symbol == "violence" and reach:
        return Arc(0, "threatening", THREAT_WEIGHT)
    return Arc(
        _SCOPE_WORDS if symbol == "intent" else _decrement_scope(reach, symbol), symbol
    )


def _target_transition(state: tuple[str | None, str | None], symbol: str) -> Arc:
    """Apply the target weight at the end of a clause, wherever in it the target appears."""
    kind, target = state
    if symbol in _CLAUSE_ENDS:
        return Arc((None, None), symbol, TARGET_WEIGHTS[kind][target] if kind else 1.0)
    if symbol in TARGET_WEIGHTS and kind != "insulting":
        kind = symbol
    if symbol in _TARGETS:
        target = max(target, symbol, key=_TARGETS.index)
    return Arc((kind, target), symbol)


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Discount matches in the scope of a negation. A double negation cancels out."""
    if symbol == "not":
        return Arc(0 if reach else _SCOPE_WORDS, symbol)
    is_negated = reach and symbol in TARGET_WEIGHTS
    return Arc(
        _decrement_scope(reach, symbol), symbol, NEGATED_WEIGHT if is_negated else 1.0
    )


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    """Discount matches inside quotes or between a reporting verb and the end of the sentence."""
    transitions = {
        "own": {"quote": "quoted", "report": "reported"},
        "reported": {"quote": "quoted", "stop": "own"},
        "quoted": {"quote": "own"},
    }
    is_reported = voice != "own" and symbol in TARGET_WEIGHTS
    return Arc(
        transitions[voice].get(symbol, voice),
        symbol,
        REPORTED_WEIGHT if is_reported else 1.0,
    )


def _decrement_scope(reach: int, symbol: str) -> int:
    return 0 if symbol in _CLAUSE_ENDS else max(reach - 1, 0)


def build_clause_transducer() -> Transducer:
    """Compose the five transducers."""
    transducer = Transducer.from_rule(
        _insult_transition, False, [*WORD_CLASSES, "insult", "word"]
    )
    cascade = (
        (_threat_transition, 0),
        (_target_transition, (None, None)),
        (_negation_transition, 0),
        (_reported_speech_transition, "own"),
    )
    for transition, start_state in cascade:
        transducer = transducer.then(
            Transducer.from_rule(transition, start_state, transducer.outputs())
        )
    return transducer


class Clause(NamedTuple):
    """A matched clause with its zero-based `line` number, `kind`, matched `words` and `weight`."""

    line: int
    kind: str
    words: list[str]
    weight: float


@dataclass
class Grammar:
    """The clause transducer and its lexicon.

    `insults` adds weighted terms to the built-in insults. A term ending in `*` matches any word
    with that prefix.
    """

    insults: Mapping[str, float] = field(default_factory=dict)

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the clauses that match the grammar. State is reset at the start of each line."""
        text = text.lower()
        if self._has_trigger(text):
            for line_number, line in enumerate(text.split("\n")):
                if self._has_trigger(line):
                    yield from self._read_line(line_number, line)

    def _read_line(self, line_number: int, line: str) -> Iterator[Clause]:
        line = line.replace("’", "'").replace("n't", " not").replace("'ll", " will")
        arcs = self._machine.arcs
        state = 0
        kind = None
        words = []
        weight = 0.0
        for token in regex.findall(_TOKEN_PATTERN, f"{line}."):
            symbol, word_weight = self._classify(token)
            state, output, arc_weight = arcs[state][symbol]
            if output in TARGET_WEIGHTS:
                kind = output
                weight = weight + word_weight * arc_weight
                words.append(token)
            elif words and output in _CLAUSE_ENDS:
                yield Clause(line_number, kind, words, weight * arc_weight)
                words, weight = [], 0.0

    def _classify(self, token: str) -> tuple[str, float]:
        """Return a token's class and weight from its highest-weighted exact or prefix match."""
        symbol, weight = self._lexicon.get(token, ("word", 0.0))
        for length in self._stem_lengths:
            if (
                prefix_entry := self._lexicon.get(f"{token[:length]}*")
            ) and prefix_entry[1] > weight:
                symbol, weight = prefix_entry
        return symbol, weight

    def _has_trigger(self, text: str) -> bool:
        """Check for an insult or violence term. Every match needs one, so this is a fast prefilter."""
        return next(self._triggers.iter(text), None) is not None

    @cached_property
    def _machine(self) -> Transducer:
        return build_clause_transducer()

    @cached_property
    def _lexicon(self) -> dict[str, tuple[str, float]]:
        insult_weights = {
            word: weight for weight, words in INSULTS.items() for word in words.split()
        }
        for term, weight in self.insults.items():
            insult_weights[term] = max(weight, insult_weights.get(term, 0.0))
        class_entries = {
            word: (name, 1.0)
            for name, words in WORD_CLASSES.items()
            for word in words.split()
        }
        return {
            term: ("insult", weight) for term, weight in insult_weights.items()
        } | class_entries

    @cached_property
    def _stem_lengths(self) -> list[int]:
        return sorted({len(term) - 1 for term in self._lexicon if term.endswith("*")})

    @cached_property
    def _triggers(self) -> "ahocorasick.Automaton":
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, (symbol, _) in self._lexicon.items():
            if symbol in ("insult", "violence"):
                automaton.add_word(term.removesuffix("*"))
        automaton.make_automaton()
        return automaton
