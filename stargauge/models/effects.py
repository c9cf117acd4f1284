"""Additive model specifications.

    rating = mean + effect + effect + ... + error

An effect is the mean residual per key value, after subtracting the global mean and the effects it
depends on. A model is a tuple of effects. Defining one triggers no computation; see `fitting`.
"""

from __future__ import annotations

from dataclasses import dataclass

from stargauge.operators.prepare import RELEASED

# Shrinkage values from the study, for the movie-only model, the larger models and the final model.
MOVIE_LAMBDA = 1.75
DEFAULT_LAMBDA = 4.75
FINAL_LAMBDA = 5.25

ALL_ROWS = "true"


@dataclass(frozen=True)
class Effect:
    """An effect estimated per `key` value as `sum(rating - mean - after) / (count + lam)`.

    `name` is the output column for the estimate and `where` is a SQL predicate selecting the rows
    to fit on. The mean is always computed over all training rows.
    """

    name: str
    key: str
    after: tuple[Effect, ...] = ()
    lam: float = 0.0
    where: str = ALL_ROWS

    def __post_init__(self) -> None:
        if self.lam < 0:
            raise ValueError(f"{self.name}: shrinkage cannot be negative")
        for dep in self.after:
            if dep.where not in (ALL_ROWS, self.where):
                raise ValueError(
                    f"{self.name}: {dep.name} may be missing on some of its rows"
                )


Effects = tuple[Effect, ...]

MOVIE = Effect("bi", "movie_id")
USER = Effect("bu", "user_id", after=(MOVIE,))
AGE = Effect("ba", "age_rating", after=(MOVIE, USER), where=RELEASED)
GENRE_MIX = Effect("bg_mix", "genres", after=(MOVIE, USER, AGE), where=RELEASED)


def movie_model(lam: float = MOVIE_LAMBDA, where: str = RELEASED) -> Effects:
    """Define a model with regularized movie effects."""
    return (Effect("bi", "movie_id", lam=lam, where=where),)


def movie_user_model(
    lam: float = DEFAULT_LAMBDA, where: str = RELEASED, user_lam: float | None = None
) -> Effects:
    """Define regularized movie effects, then user effects. `user_lam` overrides `lam` for users."""
    movie = movie_model(lam, where)
    return (
        *movie,
        Effect("bu", "user_id", movie, lam if user_lam is None else user_lam, where),
    )


def full_model(lam: float = FINAL_LAMBDA) -> Effects:
    """Define regularized movie, user and genre-combination effects and an unregularized age effect.

    The age effect is fitted independently of the regularized ones: it depends on the unregularized
    movie and user effects, and the genre effect does not subtract it.
    """
    movie_user = movie_user_model(lam)
    return (*movie_user, Effect("bg", "genres", movie_user, lam, RELEASED), AGE)


# Regularized movie and user effects over all ratings. Does not require the catalogue.
BASELINE = movie_user_model(where=ALL_ROWS)
