-- Each unpacked coverage with the lowest plan carrying both its plan id and contract id.
WITH cov AS (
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
),
plans AS (
    SELECT resource_id AS plan_resource_id, list_transform(identifier, lambda x: x.value) AS vals,
           extension[1].value_string AS segment_id,
           list_filter(extension, lambda x: x.url = 'plan_type')[-1].value_string AS plan_type
    FROM coverage_resources WHERE resource_type = 'InsurancePlan'
),
matches AS (
    SELECT c.resource_id, min(p.plan_resource_id) AS plan_resource_id
    FROM cov c JOIN plans p ON list_contains(p.vals, c.plan_id) AND list_contains(p.vals, c.contract_id)
    GROUP BY c.resource_id
)
SELECT c.resource_id, c.transaction_id, m.plan_resource_id, p.segment_id, p.plan_type
FROM cov c LEFT JOIN matches m USING (resource_id) LEFT JOIN plans p USING (plan_resource_id)
