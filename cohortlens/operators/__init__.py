"""``DataFrame -> DataFrame`` operators: survivor per key, ranks, shares, profiles and checks."""
