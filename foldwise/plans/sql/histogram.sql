-- Ages per outcome in twenty shared bins.
WITH ages AS (
    SELECT survived, min(age) OVER () AS lo, max(age) OVER () AS hi,
           if(hi = lo, 1, least(20, 1 + floor(20 * (age - lo) / (hi - lo) + 1e-9))) AS own_bin
    FROM passengers_train
    WHERE age IS NOT NULL
)
SELECT survived, bin::INT AS bin_no, lo + (bin - 1) * (hi - lo) / 20 AS bin_low, lo + bin * (hi - lo) / 20 AS bin_high,
       count(*) FILTER (own_bin = bin) AS n, n / count(*) AS share
FROM ages, range(1, 21) AS bins(bin)
GROUP BY survived, bin, lo, hi
