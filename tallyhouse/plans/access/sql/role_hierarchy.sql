WITH pairs AS MATERIALIZED (FROM {{role_reach}} WHERE depth > 0)
SELECT heir AS grantee_role, reached AS granted_role, depth,
       depth = 1 AND EXISTS (
           FROM pairs step JOIN pairs rest ON rest.heir = step.reached
           WHERE step.heir = p.heir AND step.depth = 1 AND rest.reached = p.reached
       ) AS double_inheritance
FROM pairs p
