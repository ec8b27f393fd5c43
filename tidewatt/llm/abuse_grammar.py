"""Weighted grammar for detecting abusive clauses: five finite-state transducers over word classes.

The first two detect *attacks* and emit them as symbols prefixed with ``!``. The other three tag each attack with its
context and adjust its weight accordingly. For example, "You are not an idiot" produces ``!insult denied``.
"""

from dataclasses import dataclass

from tidewatt.llm.transducers import (
    EPSILON,
    ArcTable,
    Transducer,
    WeightedOutputs,
    compose,
    write,
)

WORD = "word"
INSULT = "insult"
SLIGHT = "slight"
HARM = "harm"
PAUSE = "pause"
STOP = "stop"
BREAK = "break"
CLAUSE_ENDS = (PAUSE, STOP, BREAK)

CONTEXTS = ("intensifier", "intent", "target", "negation", "report", "quote")
ALPHABET = (WORD, INSULT, SLIGHT, HARM, *CONTEXTS, *CLAUSE_ENDS)
# Maximum number of words between an attack and a preceding intent, negation or target, or a following target.
_REACH_BEFORE, _REACH_AFTER = 3, 1


@dataclass(frozen=True)
class GrammarWeights:
    """Abuse probability of each attack type when it targets a person, and the multiplier for each context."""

    tirade: float = 0.98
    insult: float = 0.9
    slight: float = 0.6
    threat: float = 0.8
    violence: float = 0.3
    unaimed: float = 0.5
    denied: float = 0.05
    reported: float = 0.25


def build_abuse_grammar(weights: GrammarWeights) -> ArcTable:
    """Compose the five transducers. The result emits only attacks, each no later than the end of its clause."""
    builders = (insults, threats, negations, reported_speech, targets)
    return compose(*(builder(weights) for builder in builders)).table(ALPHABET)


def insults(weights: GrammarWeights) -> Transducer:
    """Tag abusive words as attacks, using ``tirade`` directly after an intensifier or another abusive word."""

    def transition(is_intensified: bool, symbol: str) -> tuple[bool, WeightedOutputs]:
        if symbol not in (INSULT, SLIGHT):
            return symbol == "intensifier", write(symbol)
        attack_type = "tirade" if is_intensified else symbol
        return True, write(f"!{attack_type}", getattr(weights, attack_type))

    return Transducer(False, transition)


def threats(weights: GrammarWeights) -> Transducer:
    """Tag harm verbs as ``threat`` within the scope of an intent word, and as ``violence`` otherwise."""

    def transition(scope: int, symbol: str) -> tuple[int, WeightedOutputs]:
        attack_type = "threat" if scope else "violence"
        outputs = (
            write(f"!{attack_type}", getattr(weights, attack_type))
            if symbol == HARM
            else write(symbol)
        )
        return _remaining_scope(scope, symbol, "intent"), outputs

    return Transducer(0, transition)


def negations(weights: GrammarWeights) -> Transducer:
    """Tag attacks as ``denied`` within the scope of a negation in the same clause."""

    def transition(scope: int, symbol: str) -> tuple[int, WeightedOutputs]:
        outputs = (
            write(f"{symbol} denied", weights.denied)
            if scope and _is_attack(symbol)
            else write(symbol)
        )
        return _remaining_scope(scope, symbol, "negation"), outputs

    return Transducer(0, transition)


def reported_speech(weights: GrammarWeights) -> Transducer:
    """Tag attacks as ``reported`` after a reporting verb in the same sentence or in quotes. A newline ends a quote."""

    def transition(
        state: tuple[bool, bool], symbol: str
    ) -> tuple[tuple[bool, bool], WeightedOutputs]:
        in_report = symbol == "report" or (state[0] and symbol not in (STOP, BREAK))
        in_quote = state[1] != (symbol == "quote") and symbol != BREAK
        is_reported = (in_report or in_quote) and _is_attack(symbol)
        return (in_report, in_quote), (
            write(f"{symbol} reported", weights.reported)
            if is_reported
            else write(symbol)
        )

    return Transducer((False, False), transition)


def targets(weights: GrammarWeights) -> Transducer:
    """Tag attacks as ``unaimed`` unless a target word is nearby, buffering each until the lookahead resolves it."""

    def transition(
        state: tuple[int, str, int], symbol: str
    ) -> tuple[tuple[int, str, int], WeightedOutputs]:
        scope, pending, lookahead = state
        outputs = ()
        if pending and symbol == "target":
            pending, outputs = "", write(pending)
        elif pending and (not lookahead or _is_attack(symbol) or symbol in CLAUSE_ENDS):
            pending, outputs = "", write(f"{pending} unaimed", weights.unaimed)
        lookahead = lookahead - 1 if pending else 0
        if _is_attack(symbol) and scope:
            outputs += write(symbol)
        elif _is_attack(symbol):
            pending = symbol
            lookahead = _REACH_AFTER
            outputs = outputs + write(EPSILON)
        return (_remaining_scope(scope, symbol, "target"), pending, lookahead), outputs

    return Transducer((0, "", 0), transition)


def _is_attack(symbol: str) -> bool:
    return symbol.startswith("!")


def _remaining_scope(scope: int, symbol: str, trigger: str) -> int:
    """Return the number of words left in the trigger's scope after reading ``symbol``. Attacks do not reduce it."""
    if symbol == trigger:
        return _REACH_BEFORE + 1
    return 0 if symbol in CLAUSE_ENDS else max(scope - (not _is_attack(symbol)), 0)
