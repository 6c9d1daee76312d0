-- A macro-free expression template: {n} rounded to units of 10^8 with one
-- decimal, by the exact binary value of the double nearest n / 1e8, exact
-- halves to even. See eodlens.functions.numbers.to_hundred_millions.
CAST(CASE WHEN {n} < 0 THEN -1 ELSE 1 END * (
    (abs({n}) // 10000000) + CASE
        WHEN abs({n}) % 10000000 > 5000000 THEN 1
        WHEN abs({n}) % 10000000 < 5000000 THEN 0
        WHEN ((16.0 * (CAST(abs({n}) AS DOUBLE) / 1e8) - CAST(2 * (abs({n}) // 10000000) + 1 AS DOUBLE))
              + 4.0 * (CAST(abs({n}) AS DOUBLE) / 1e8)) > 0 THEN 1
        WHEN ((16.0 * (CAST(abs({n}) AS DOUBLE) / 1e8) - CAST(2 * (abs({n}) // 10000000) + 1 AS DOUBLE))
              + 4.0 * (CAST(abs({n}) AS DOUBLE) / 1e8)) < 0 THEN 0
        ELSE (abs({n}) // 10000000) % 2 END) AS DOUBLE) / 10.0 + 0.0
