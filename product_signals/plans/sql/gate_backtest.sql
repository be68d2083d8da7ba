SELECT date_trunc('month', cutoff)::DATE AS month_start, coalesce(gate_pass, false) AS gate_pass,
    count(*) AS outcomes, count(*) FILTER (net_profit_30d > 0) AS profitable, avg(net_profit_30d) AS mean_profit
FROM {{outcome_economics}}
GROUP BY ALL
