"""Random values for synthetic data generation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1-based dash positions in the 8-4-4-4-12 hexadecimal GUID format.
GUID_DASH_POSITIONS = (9, 14, 19, 24)
DOUBLE_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Reproducible random values keyed by row number. Different names give independent streams.

    Each value is a hash of the seed, the stream name and the row number. Unlike ``rand(seed)``, it is stable
    across partition counts and task retries.
    """

    row_no: Column
    seed: int

    def below(self, name: str, bound: int) -> Column:
        """Return a uniform random integer in ``[0, bound)``."""
        return F.pmod(self._bits(name), F.lit(bound))

    def fraction(self, name: str) -> Column:
        """Return a uniform random double in ``[0, 1)``."""
        return (
            F.shiftrightunsigned(self._bits(name), 64 - DOUBLE_BITS) * 2.0**-DOUBLE_BITS
        )

    def guid(self, name: str) -> Column:
        """Return an uppercase GUID. It is unique per row because the hash is collision-free for 64-bit inputs."""
        guid_col = F.concat(
            *(
                F.lpad(F.hex(self._bits(f"{name}/{half}")), 16, "0")
                for half in ("first", "second")
            )
        )
        for position in GUID_DASH_POSITIONS:
            guid_col = F.overlay(guid_col, F.lit("-"), position, 0)
        return guid_col

    def _bits(self, name: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}/{name}"), self.row_no)


def new_guid() -> Column:
    """Generate a random uppercase GUID that differs across rows, calls and runs."""
    return F.upper(F.uuid())
