"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

The transducers consume token classes, and weights are multiplied along the cascade. A clause's
weight is the sum of its attack weights, multiplied by the weight of the arc that ends the clause.
"""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, reduce
from itertools import groupby
from typing import NamedTuple

WORD = "word"
INSULT = "insult"
BOOST = "boost"
INTENT = "intent"
HARM = "harm"
TARGET = "target"
OBJECT = "object"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
SPEAKER = "speaker"
FUTURE = "future"
URGE = "urge"
SELF = "self"
AND = "and"
QUANTITY = "quantity"
OPINION = "opinion"
ONLY = "only"
PAUSE = "pause"
STOP = "stop"
LINE_END = "line end"
ATTACK, AIMED_ATTACK = "attack", "aimed attack"

_ATTACKS = (ATTACK, AIMED_ATTACK)
_CLAUSE_ENDS = (PAUSE, STOP, LINE_END)

# Token class sequences that form a threat. A target before the verb must be an object pronoun, as
# in German, French and Spanish: in "will you kill the job", "you" is the subject.
_THREAT_PATTERNS = (
    (INTENT, HARM, TARGET),
    (INTENT, HARM, OBJECT),
    (INTENT, OBJECT, HARM),
    (OBJECT, INTENT, HARM),
    (URGE, HARM, SELF),
)

# Maximum number of unrelated tokens allowed after each element of a threat pattern.
_MAX_TOKEN_GAP = {SPEAKER: 1, INTENT: 3, URGE: 1, OBJECT: 2, HARM: 0}

# A verb at the very start of a clause is treated as an imperative.
_IDLE, _CLAUSE_START = ((), 0), ((URGE,), 0)

# Words and punctuation for each token class, in English, German, French and Spanish. The insults
# are only a seed list; most are learned from labels.
LEXICON = {
    INSULT: "idiot idiots moron morons imbecile stupid loser losers scum bastard asshole bitch"
    " dummkopf arschloch trottel crétin connard imbécile idiota imbécil estúpido",
    BOOST: "total complete absolute utter such fucking bloody damn verdammter espèce maldito",
    SPEAKER: "i we ich wir je nous yo",
    FUTURE: "will shall gonna going werden",
    INTENT: "i'll we'll werde vais allons voy vamos",
    URGE: "go should please",
    HARM: "kill murder stab strangle hurt töten umbringen tuer frapper matar golpear",
    TARGET: "you you're your he she they him her them du tu toi tú eres",
    SELF: "yourself yourselves",
    OBJECT: "dich dir euch te vous",
    NEGATION: "not no never isn't aren't wasn't don't doesn't didn't won't wouldn't"
    " can't cannot couldn't shouldn't weren't ain't nicht kein keine nie pas jamais nunca",
    OPINION: "think believe mean say saying call calling denke glaube pense crois creo",
    ONLY: "only just nur seulement solo",
    AND: "and und et y",
    QUANTITY: "all both each of",
    REPORT: "said says told wrote called calls claimed shouted reported sagte nannte dit dijo",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; : but aber mais pero",
    STOP: ". ! ?",
}
_WORD_TO_CLASS = {
    word: name for name, words in LEXICON.items() for word in words.split()
}
_WORD_TO_CLASS = {
    word: name for word, name in _WORD_TO_CLASS.items() if name != INSULT
} | {"\n": LINE_END}
_SYMBOLS = (WORD, *LEXICON, LINE_END, *_ATTACKS)

_TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'(?:ll|re|t)\b)?|[\n"“”„«»,;:.!?]""")

# A lexicon entry matches a word prefix or, if it ends in a space, a whole word.
STEM_LENGTHS = range(3, 10)

Arc = tuple[Hashable, str, float]


class Attack(NamedTuple):
    """An abusive token's start offset, its contribution to the clause weight, and the clause span."""

    place: int
    weight: float
    clause: tuple[int, int]


@dataclass(frozen=True)
class Transducer:
    """A weighted FST. ``arcs`` maps (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    arcs: Mapping[tuple[Hashable, str], Arc]

    @classmethod
    def of(
        cls, start: Hashable, transition: Callable[[Hashable, str], Arc]
    ) -> "Transducer":
        """Build a transducer by evaluating ``transition`` over all reachable states."""
        arcs, stack = {}, [start]
        while stack:
            state = stack.pop()
            for symbol in _SYMBOLS:
                if (state, symbol) not in arcs:
                    arcs[state, symbol] = transition(state, symbol)
                    stack.append(arcs[state, symbol][0])
        return cls(start, arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a single transducer equivalent to applying ``other`` to this one's output."""

        def transition(states: tuple, symbol: str) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0], symbol]
            second_state, output, second_weight = other.arcs[states[1], intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.of((self.start, other.start), transition)


def _insult_transition(boosted: bool, symbol: str) -> Arc:
    """Emit an attack for each insult, with a higher weight after an intensifier."""
    if symbol == INSULT:
        return False, ATTACK, 1.5 if boosted else 1.0
    return symbol == BOOST, symbol, 1.0


def _threat_transition(state: tuple[tuple[str, ...], int], symbol: str) -> Arc:
    """Match threats of harm by the speaker and incitement to self-harm.

    Future tense signals intent only in the first person: "this will hurt you" is a warning. The
    intent carries over to another verb after "and".
    """
    matched, remaining_gap = state
    element = INTENT if matched == (SPEAKER,) and symbol in (FUTURE, URGE) else symbol
    if (*matched, element) in _THREAT_PATTERNS:
        return _IDLE, AIMED_ATTACK, 2.0
    for prefix in ((*matched, element), (element,)):
        if prefix == (SPEAKER,) or any(
            pattern[: len(prefix)] == prefix for pattern in _THREAT_PATTERNS
        ):
            return (prefix, _MAX_TOKEN_GAP[element]), symbol, 1.0
    if symbol in _CLAUSE_ENDS:
        state = _CLAUSE_START
    elif symbol == AND and INTENT in matched:
        state = tuple(element for element in matched if element != HARM), 1
    elif not (symbol == QUANTITY and HARM in matched):
        state = (matched, remaining_gap - 1) if remaining_gap else _IDLE
    return state, symbol, 1.0


def _target_transition(aimed: bool, symbol: str) -> Arc:
    """Double the weight of a clause that mentions a target, before or after the attack."""
    if symbol in _CLAUSE_ENDS:
        return False, symbol, 2.0 if aimed else 1.0
    return aimed or symbol in (TARGET, OBJECT, SELF, AIMED_ATTACK), symbol, 1.0


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Heavily downweight attacks in the four tokens after a negation. Double negations cancel.

    An opinion verb extends the scope ("I don't think ..."). "Not only" is not a negation.
    """
    if symbol == NEGATION:
        return 0 if reach else 4, symbol, 1.0
    if reach == 4 and symbol in (OPINION, ONLY):
        return 6 if symbol == OPINION else 0, symbol, 1.0
    weight = 0.1 if reach and symbol in _ATTACKS else 1.0
    return 0 if symbol in _CLAUSE_ENDS else max(reach - 1, 0), symbol, weight


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    """Downweight attacks after a reporting verb, until the end of the sentence or quotation.

    First-person reports ("I said") are not discounted. A quotation with no preceding attribution,
    as in dialogue, gets half weight.
    """
    discounts = {"reported": 0.2, "quoted": 0.2, "cited": 0.5}
    weight = discounts.get(voice, 1.0) if symbol in _ATTACKS else 1.0
    if voice == "speaker" and symbol != REPORT:
        voice = "own"
    transitions = {
        ("own", SPEAKER): "speaker",
        ("speaker", REPORT): "own",
        ("own", QUOTE): "cited",
        ("cited", QUOTE): "own",
        ("own", REPORT): "reported",
        ("reported", STOP): "own",
        ("reported", QUOTE): "quoted",
        ("quoted", QUOTE): "own",
    }
    return (
        "own" if symbol == LINE_END else transitions.get((voice, symbol), voice),
        symbol,
        weight,
    )


@cache
def grammar() -> Transducer:
    """Build and cache the composed transducer."""
    cascade = [
        Transducer.of(False, _insult_transition),
        Transducer.of(_CLAUSE_START, _threat_transition),
        Transducer.of(False, _target_transition),
        Transducer.of(0, _negation_transition),
        Transducer.of("own", _reported_speech_transition),
    ]
    return reduce(Transducer.compose, cascade)


def _classify_token(token: str, insults: Mapping[str, float]) -> tuple[str, float]:
    if token in _WORD_TO_CLASS:
        return _WORD_TO_CLASS[token], 1.0
    whole_word = f"{token} "
    entries = (whole_word, *(whole_word[:length] for length in STEM_LENGTHS))
    weight = max(insults.get(entry, 0.0) for entry in entries)
    return (INSULT, weight) if weight else (WORD, 1.0)


def find_attacks(text: str, insults: Mapping[str, float]) -> Iterator[Attack]:
    """Yield the attacks in a lowercased text, in order of occurrence."""
    arcs, state = grammar().arcs, grammar().start
    insult_prefixes = {entry[: STEM_LENGTHS[0]].rstrip() for entry in insults}
    clause_start, pending_attacks = 0, []
    for match in _TOKEN_PATTERN.finditer(text.replace("’", "'") + "\n"):
        token = match[0]
        if token[: STEM_LENGTHS[0]] in insult_prefixes:
            symbol, word_weight = _classify_token(token, insults)
        else:
            symbol = _WORD_TO_CLASS.get(token, WORD)
            word_weight = 1.0
        state, output, weight = arcs[state, symbol]
        if output in _ATTACKS:
            pending_attacks.append((match.start(), word_weight * weight))
        elif output in _CLAUSE_ENDS:
            for offset, attack_weight in pending_attacks:
                yield Attack(
                    offset, attack_weight * weight, (clause_start, match.start())
                )
            clause_start, pending_attacks = match.end(), []


def group_by_clause(attacks: Iterable[Attack]) -> Iterator[tuple[int, int, float]]:
    """Group consecutive attacks by clause and yield each clause's start, end and total weight."""
    for (start, end), clause_attacks in groupby(attacks, lambda attack: attack.clause):
        yield start, end, sum(attack.weight for attack in clause_attacks)


def find_attack_clauses(
    text: str, insults: Mapping[str, float]
) -> Iterator[tuple[int, int, float]]:
    """Yield the start, end and weight of each clause containing an attack in a lowercased text."""
    return group_by_clause(find_attacks(text, insults))
