-- The three figures of each current plan row that the facts use.
SELECT material, market, period_date, consensus_demand, ibp_forecast, budget_volumes
FROM current_plans
