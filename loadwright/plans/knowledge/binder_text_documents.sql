SELECT CAST(policy_id AS VARCHAR) AS doc_id,
       concat_ws(chr(10), 'Insurance Company Name: ' || company, 'Unique Policy Identifier: ' || policy_number,
                 'Name of Insurance Broker: ' || broker, 'Geographical Area of Coverage: ' || coverage_territory) AS text,
       company AS insured, policy_number AS policyid, coverage_territory AS territory, broker
FROM binder_info
