-- uses: rolled_out_config as sla_config, sla_breach_summary
SELECT * FROM sla_breach_summary
