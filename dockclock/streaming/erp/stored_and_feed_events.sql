-- uses: feed_events
FROM raw_otslog UNION ALL BY NAME FROM feed_events
