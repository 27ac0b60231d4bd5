"""A grammar for scoring abusive clauses, composed of five weighted finite-state transducers over word classes.

Each path through a clause selects one insult or violent term and rewrites it as `ABUSE`. The later
transducers weight that symbol by its context, so "you idiot" scores higher than "idiot", which
scores higher than "he called me an idiot" and "you are no idiot".
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from wellfix.llm.transducers import Arc, Transducer

PLAIN = "plain"
INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
ABUSE = "abuse"

# Seed lexicon for each class in English, German, French and Spanish. Additional insults are learned from labels.
CLASS_WORDS = {
    INSULT: """
        asshole bastard bitch clown clowns cretin disgusting dumb dumbass fool fools idiot idiotic idiots imbecile
        jerk loser losers moron moronic morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch dummkopf trottel abruti connard crétin imbécile salaud estúpido gilipollas idiota imbécil
    """,
    VIOLENCE: """
        destroy hurt kill murder punch shoot slaughter stab strangle torture
        erschießen töten umbringen frapper tuer golpear matar matarte
    """,
    INTENT: "deserve deserves going gonna i'll must shall should we'll will werde werden allons vais vamos voy",
    TARGET: "you you'll you're your yourself yourselves dich dir du euch toi tu vous eres tú usted",
    NEGATION: """
        ain't aren't can't cannot didn't doesn't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie jamais pas nunca
    """,
    REPORT: """
        accused called calling calls claimed claims quoted reported said says shouted told wrote
        nannte sagte schrieb dit traité dijo llamó
    """,
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but aber sondern mais pero sino",
}

_WORD_CLASSES = [PLAIN, *CLASS_WORDS]
_DONE = "done"


@dataclass(frozen=True)
class AbuseGrammar:
    """The weight multiplier for each context pattern, and the scope of a cue in words (`reach`)."""

    stated_intent: float = 1.5
    mere_violence: float = 0.1
    targeted: float = 2.5
    negated: float = 0.05
    reported: float = 0.2
    reach: int = 4

    def compile(self) -> Transducer:
        alphabet = [*_WORD_CLASSES, ABUSE]
        cascade = [
            Transducer.from_rule(_WORD_CLASSES, None, self._insult),
            Transducer.from_rule(
                alphabet, 0, self._threat, lambda state: state == _DONE
            ),
            Transducer.from_rule(alphabet, (TARGET, 0), self._target),
            Transducer.from_rule(alphabet, 0, self._negation),
            Transducer.from_rule(alphabet, (False, False), self._reported_speech),
        ]
        return reduce(Transducer.compose, cascade)

    def _left_after(self, remaining: int, symbol: str, cue: str) -> int:
        """Return the number of words remaining in a cue's scope after `symbol`. A pause ends the scope."""
        return (
            self.reach
            if symbol == cue
            else 0 if symbol == PAUSE else max(remaining - 1, 0)
        )

    def _insult(self, state: str | None, symbol: str) -> Iterable[Arc]:
        """Rewrite at most one insult per path as `ABUSE`."""
        yield symbol, 1, state
        if symbol == INSULT and state != _DONE:
            yield ABUSE, 1, _DONE

    def _threat(self, state: int | str, symbol: str) -> Iterable[Arc]:
        """Rewrite one violent term as `ABUSE` on paths with no insult. It is a threat only after an intent cue."""
        if state == _DONE:
            if symbol != ABUSE:
                yield symbol, 1, _DONE
            return
        yield symbol, 1, (
            _DONE if symbol == ABUSE else self._left_after(state, symbol, INTENT)
        )
        if symbol == VIOLENCE:
            yield ABUSE, self.stated_intent if state else self.mere_violence, _DONE

    def _target(self, state: tuple[str, int] | str, symbol: str) -> Iterable[Arc]:
        """Upweight abuse within `reach` words before or after a second-person reference."""
        if state == _DONE:
            yield symbol, 1, _DONE
            return
        last_cue, remaining = state
        if symbol not in (TARGET, ABUSE):
            yield symbol, 1, (last_cue, max(remaining - 1, 0))
        elif remaining and symbol != last_cue:
            yield symbol, self.targeted, _DONE
        else:
            yield symbol, 1, (symbol, self.reach)

    def _negation(self, remaining: int, symbol: str) -> Iterable[Arc]:
        """Downweight abuse within the scope of a preceding negation."""
        yield symbol, (
            self.negated if symbol == ABUSE and remaining else 1
        ), self._left_after(remaining, symbol, NEGATION)

    def _reported_speech(self, state: tuple[bool, bool], symbol: str) -> Iterable[Arc]:
        """Downweight abuse inside quotation marks, or between a reporting verb and the next pause."""
        is_quoted, is_reported = state
        weight = self.reported if symbol == ABUSE and (is_quoted or is_reported) else 1
        yield symbol, weight, (
            is_quoted != (symbol == QUOTE),
            symbol == REPORT or (is_reported and symbol != PAUSE),
        )
