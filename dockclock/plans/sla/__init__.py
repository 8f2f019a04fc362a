"""SLA jobs for warehouse orders, from order classification to breach dashboards."""
