-- One flat row per stored Coverage with a transaction id.
SELECT * FROM (
    SELECT resource_id,
           list_filter(identifier, lambda x: x.type_text = 'transaction_id')[-1].value AS transaction_id,
           list_filter(identifier, lambda x: x.type_text = 'policy_number')[-1].value AS policy_number,
           list_filter(identifier, lambda x: x.type_text = 'cms_contract_id/carrier_id')[-1].value AS contract_id,
           list_filter(identifier, lambda x: x.type_text = 'plan_id')[-1].value AS plan_id,
           list_filter(extension, lambda x: x.url = 'county')[-1].value_string AS county,
           list_filter(extension, lambda x: x.url = 'birth_date')[-1].value_string AS birth_date,
           list_filter(extension, lambda x: x.url = 'gender')[-1].value_string AS gender,
           list_filter(extension, lambda x: x.url = 'zip')[-1].value_string AS zip,
           list_filter(extension, lambda x: x.url = 'Csr Tier')[-1].value_string AS csr_tier,
           list_filter(extension, lambda x: x.url = 'Alliance ID')[-1].value_string AS alliance_id,
           status, last_updated, period_start
    FROM coverage_resources WHERE resource_type = 'Coverage'
) WHERE transaction_id IS NOT NULL
