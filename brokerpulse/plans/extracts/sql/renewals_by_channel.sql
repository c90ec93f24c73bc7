-- uses: current_brokers, channel_list
SELECT ref_month, channel1_id, channel1_name, coalesce(sum(COLUMNS(['expected', 'renewed'])), 0)::BIGINT
FROM renewal_monthly
LEFT JOIN current_brokers USING (broker_id)
LEFT JOIN channel_list USING (agreement_id)
GROUP BY ALL
