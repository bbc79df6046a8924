SELECT customer_segment, net_profit,
       CASE WHEN sum(net_profit) OVER () <> 0 THEN net_profit / sum(net_profit) OVER () END AS profit_share
FROM (SELECT customer_segment, sum(net_profit) AS net_profit FROM sales_view_all GROUP BY customer_segment) s
