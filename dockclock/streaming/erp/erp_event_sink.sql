-- uses: feed_events as raw_otslog, timed_events
SELECT olbran, olord, olodat, oltran, oltdat, olttim, source_system, event_ts,
  kafka_topic, kafka_partition, kafka_offset, received_at
FROM timed_events
