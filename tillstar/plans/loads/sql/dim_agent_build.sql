-- uses: typed_staging
SELECT DISTINCT ON (agent_id)
       agent_id, agent_first_name, agent_last_name, agent_email, agent_country, agent_postal_code
FROM typed_staging
WHERE agent_id IS NOT NULL
ORDER BY load_seq
