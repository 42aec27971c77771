"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers.

Tokens are first mapped to cues. The transducers then weight each insult or threat by its context:
"you are an idiot" scores high, "idiot" on its own scores lower, and "you are not an idiot" or
"she said you are an idiot" scores low.
"""

from collections.abc import Iterator, Sequence
from enum import IntEnum
from functools import reduce

from shelftrack.llm.transducers import Arc, Transducer


class Cue(IntEnum):
    """The role of a word or punctuation mark in the grammar."""

    OTHER = 0
    INSULT = 1
    THREAT = 2
    TARGET = 3
    NEGATION = 4
    REPORT = 5
    LINK = 6
    PAUSE = 7
    STOP = 8
    POSSESSIVE = 9
    PERSON = 10
    SPEAKER = 11


# English words and punctuation for each cue.
CUE_WORDS = {
    Cue.INSULT: (
        "asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak idiot "
        "idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash ugly "
        "vermin worthless"
    ).split(),
    Cue.THREAT: "choke destroy hurt kill murder punch shoot slap stab strangle torture".split(),
    Cue.TARGET: "he he's she she's they're you you're yourself yourselves".split(),
    Cue.POSSESSIVE: "his their your".split(),
    Cue.PERSON: (
        "brother children daughter everybody everyone family father her him husband kids mother "
        "sister son wife"
    ).split(),
    Cue.SPEAKER: "i i've we we've".split(),
    Cue.NEGATION: (
        "ain't aren't can't cannot didn't doesn't don't isn't never no not wasn't weren't won't "
        "wouldn't"
    ).split(),
    Cue.REPORT: (
        "alleged called claimed claims quoted reported said says shouted told wrote"
    ).split(),
    Cue.LINK: (
        "a absolute all an are be being both complete each ever every going gonna is just little "
        "look of one really so such to total very want was were whole"
    ).split(),
    Cue.PAUSE: [",", ";", "although", "but", "however", "yet"],
    Cue.STOP: [".", "!", "?", "\n"],
}

# Base weight of an insult, and the multipliers applied when its clause targets someone
# (directly, loosely).
INSULT_GAIN, AIMED_INSULT_BOOSTS = 0.7, (2.5, 1.6)
THREAT_GAIN = 0.05
AIMED_THREAT_BOOSTS = (50.0, 15.0)
NEGATED_GAIN = 0.1
REPORTED_GAIN = 0.25

_ABUSE_CUES = (Cue.INSULT, Cue.THREAT)
_CLAUSE_END_CUES = (Cue.PAUSE, Cue.STOP)

# Tags for targeted abuse, as (direct, loose). A loose match skips one out-of-vocabulary word.
_AIMED_INSULT = ("aimed insult", "loosely aimed insult")
_VICTIM = ("victim", "loose victim")


def _reported_speech_arc(last: Cue, cue: Cue) -> Arc:
    """Down-weight abuse in the rest of a sentence after a reporting verb, unless first-person."""
    if last == Cue.REPORT:
        gain = REPORTED_GAIN if cue in _ABUSE_CUES else 1.0
        return Arc(Cue.OTHER if cue == Cue.STOP else last, cue, gain)
    if last == Cue.SPEAKER:
        return Arc(last if cue == Cue.LINK else Cue.OTHER, cue)
    return Arc(cue if cue in (Cue.REPORT, Cue.SPEAKER) else Cue.OTHER, cue)


def _negation_arc(negated: bool, cue: Cue) -> Arc:
    """Down-weight abuse that follows a negation, whose scope extends across linking words."""
    gain = NEGATED_GAIN if negated and cue in _ABUSE_CUES else 1.0
    return Arc(
        cue == Cue.NEGATION or (negated and cue in (Cue.LINK, *_ABUSE_CUES)), cue, gain
    )


def _target_arc(state: tuple[Cue, bool], cue: Cue) -> Arc:
    """Tag an insult that follows its target, and a person that follows a threat.

    A possessive is not a target but can precede one: "kill your family" vs. "destroy your data".
    """
    last, is_loose = state
    if (last, cue) == (Cue.TARGET, Cue.INSULT):
        return Arc(state, _AIMED_INSULT[is_loose])
    if cue in (Cue.TARGET, Cue.PERSON):
        return Arc(
            (Cue.TARGET, False), _VICTIM[is_loose] if last == Cue.THREAT else cue
        )
    if cue in (Cue.LINK, Cue.NEGATION, Cue.POSSESSIVE):
        return Arc(state, cue)
    if cue == Cue.OTHER and last != Cue.OTHER and not is_loose:
        return Arc((last, True), cue)
    return Arc((Cue.THREAT if cue == Cue.THREAT else Cue.OTHER, False), cue)


def _build_abuse_transducer(
    symbols: tuple, gain: float, target_tags: tuple, boosts: tuple
) -> Transducer:
    """Build a transducer that weights ``symbols`` and boosts a clause on its first target tag."""
    boost_by_tag = dict(zip(target_tags, boosts))

    def transition(is_targeted: bool, symbol: Cue | str) -> Arc:
        weights = gain if symbol in symbols else 1.0, (
            1.0 if is_targeted else boost_by_tag.get(symbol, 1.0)
        )
        return Arc(
            symbol in target_tags or (is_targeted and symbol not in _CLAUSE_END_CUES),
            symbol,
            *weights
        )

    return Transducer(False, transition)


def build_cascade() -> list[Transducer]:
    """Build the five transducers in order; each consumes the output of the previous one."""
    return [
        Transducer(Cue.OTHER, _reported_speech_arc),
        Transducer(False, _negation_arc),
        Transducer((Cue.OTHER, False), _target_arc),
        _build_abuse_transducer(
            (Cue.INSULT, *_AIMED_INSULT),
            INSULT_GAIN,
            _AIMED_INSULT,
            AIMED_INSULT_BOOSTS,
        ),
        _build_abuse_transducer(
            (Cue.THREAT,), THREAT_GAIN, _VICTIM, AIMED_THREAT_BOOSTS
        ),
    ]


def compile_grammar() -> list[list[Arc]]:
    """Compose the cascade into a transition table indexed by state and cue."""
    return reduce(Transducer.then, build_cascade()).table(Cue)


def find_abusive_clauses(
    grammar: list[list[Arc]], cues: Sequence[int], weights: Sequence[float]
) -> Iterator[tuple[int, int, float]]:
    """Yield the start token, exclusive end and weight of each abusive clause in a sentence."""
    state, start, total, boost = 0, 0, 0.0, 1.0
    for position, (cue, weight) in enumerate(zip([*cues, Cue.STOP], [*weights, 0.0])):
        state, output, gain, arc_boost = grammar[state][cue]
        total = total + gain * weight
        boost = boost * arc_boost
        if output in _CLAUSE_END_CUES:
            if total:
                yield start, position, total * boost
            start, total, boost = position + 1, 0.0, 1.0
